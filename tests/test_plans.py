"""Physical plans: pruning reaches the scans and the conversion stays inside the JVM."""

import pytest

from ledgerlake.operators import reports
from ledgerlake.plans import jobs, queries
from ledgerlake.plans.convert import convert
from ledgerlake.sources.tables import read_raw_tables, read_table
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stored"))
    landing = jobs.load_landing(read_table(spark, data_dir("sf0.01"), "filing_docs"), root)
    jobs.write_statement_tables(landing, root)
    return jobs.read_statement_tables(spark, root)


def test_fetch_prunes_dataset_and_statement_partitions(stored):
    main, facts = stored
    dataset = main.select("dataset").first()["dataset"]
    year, quarter = (int(x) for x in dataset.split("q"))
    plan = _plan(reports.fetch_statement(main, facts, year, quarter, "bs"))
    assert "PartitionFilters: [isnotnull(dataset" in plan and "statement#" in plan.split("PartitionFilters")[1]


def test_company_totals_prune_and_filter_by_filing(stored):
    main, facts = stored
    row = main.select("dataset", "name").first()
    year, quarter = (int(x) for x in row["dataset"].split("q"))
    plan = _plan(reports.company_concept_totals(main, facts, year, quarter, row["name"], "bs", match="all"))
    assert "PartitionFilters" in plan and "dataset" in plan.split("PartitionFilters")[1][:200]


def test_conversion_has_no_python_or_pairwise_operators(spark):
    conv = convert(read_raw_tables(spark, data_dir("sf0.01")))
    for df in (conv.items, conv.documents, conv.dropped, conv.rejected):
        plan = _plan(df)
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in plan, banned


def test_fact_scan_reads_only_needed_columns(spark):
    conv = convert(read_raw_tables(spark, data_dir("sf0.01")))
    plan = _plan(conv.items)
    num_scan = [line for line in plan.split("\n") if "num_facts" in line and "ReadSchema" in line]
    assert num_scan and all("footnote" not in line and "coreg" not in line for line in num_scan)


@pytest.mark.parametrize("query", [queries.denormalized_facts])
def test_raw_facts_are_read_once(spark, query):
    assert "num_facts" not in _plan(query(spark, data_dir("sf0.001")))
