"""Reports, staging and layer checks on the made-up drop, with results written out by hand."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import documents, reports, stats
from ledgerlake.operators.facts import clean_fact_values
from ledgerlake.operators.warehouse import statement_tables_from_items
from ledgerlake.plans import jobs
from ledgerlake.plans.convert import convert
from ledgerlake.sources.documents import read_exported_files, read_json_documents
from tests.golden import DATASET, raw_tables


@pytest.fixture(scope="module")
def conversion(spark):
    return convert(raw_tables(spark))


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """The made-up drop, exported, loaded and built."""
    root = str(tmp_path_factory.mktemp("built"))
    jobs.backfill_job(raw_tables(spark), root)
    jobs.write_statement_tables(jobs.load_landing(read_exported_files(spark, root), root), root)
    return root


def test_search_and_facts_of_one_company(conversion):
    main, facts = statement_tables_from_items(conversion.items, conversion.headers)
    found = lambda fragment: sorted(r["adsh"] for r in reports.search_company(main, DATASET, fragment).collect())
    assert (found("ACME"), found("%CORP"), found("_ETA%"), found("nobody"), found(None)) == (["f1"], ["f1", "f2"], ["f2"], [], [])
    rows = reports.company_facts(main, facts, DATASET, "ACME", "bs").orderBy("bs_id").collect()
    assert [(r["bs_id"], r["main_id"], r["concept"], r["info"], r["value"]) for r in rows] == [
        (1, 1, "Assets", "Total 'assets'", 100.0), (2, 1, "Assets", "Total 'assets'", 50.0)]
    assert reports.company_facts(main, facts, DATASET, "nobody", "bs").count() == 0


def test_conversion_stats_count_items_per_statement(conversion):
    serialized = documents.serialize_documents(conversion.documents)
    numeric = clean_fact_values(conversion.raw.num_facts).groupBy("dataset", "adsh").agg(F.count(F.lit(1)).alias("numeric_facts"))
    rows = {r["adsh"]: r for r in stats.conversion_stats(conversion.documents, numeric, serialized).collect()}
    counts = lambda r: (r["numeric_facts"], r["items"], r["bs_items"], r["cf_items"], r["ic_items"], r["json_kib"])
    assert {k: counts(r) for k, r in rows.items()} == {"f1": (8, 4, 2, 1, 1, 0), "f2": (1, 1, 1, 0, 0, 0), "f3": (0, 0, 0, 0, 0, 0)}


def test_export_counts_rejections_by_reason(spark, built):
    rows = spark.read.parquet(f"{built}/rejection_counts").collect()
    assert {(r["reason"], r["filings"]) for r in rows} == {("period", 1), ("fiscal_period", 1), ("ticker", 1)}


def test_fragments_match_names_as_like_does(spark):
    names = ["ACME CORP", "BETA CORP", "Über AG", "a\\b inc", "AB", "", "50% OFF_LTD", None]
    fragments = ["ACME", "corp", "CORP", "%CORP", "B_TA", "A%P", "_", "%", "", "AB", "B", "\\", "Ü", "E C", "RP%A", "OFF_L", "____________", None]
    main = spark.createDataFrame([(d, n) for d in ("d", "e") for n in names if d == "d" or n != "AB"], "dataset string, name string")
    asked = spark.createDataFrame([("d", f) for f in fragments * 2] + [("e", "AB")], "dataset string, company string")
    got = sorted((r["dataset"], r["company"], r["name"]) for r in reports.match_names(asked, main).collect())
    pairs = asked.distinct().join(main, "dataset").where(reports.name_matches(F.col("name"), F.col("company")))
    assert got == sorted((r["dataset"], r["company"], r["name"]) for r in pairs.collect()) and len(got) > 30
