import csv
import json
import os

from pyspark.sql import functions as F

from ledgerlake.operators import reports
from ledgerlake.plans import jobs
from ledgerlake.plans.store import write_csv, write_document_files
from ledgerlake.sources.documents import read_exported_files

# Made-up statement rows with text that needs quoting.
ROWS = [("2016q4", 1, 1, "Assets", 'Total "assets", net', "line one\nline two", "USD", 1.5),
        ("2016q4", 2, 1, "Cash", None, "", "USD", None)]
SCHEMA = "dataset string, bs_id bigint, main_id bigint, concept string, info string, label string, unit string, value double"


def test_csv_round_trip(spark, scratch):
    table = spark.createDataFrame(ROWS, SCHEMA).repartition(2)
    write_csv(table, f"{scratch}/csv")
    parts = [os.path.join(f"{scratch}/csv", name) for name in sorted(os.listdir(f"{scratch}/csv")) if name.startswith("part-")]
    text = "".join(open(part, encoding="utf-8", newline="").read() for part in parts)
    header, *lines = csv.reader(text.splitlines(keepends=True))
    assert len(parts) > 2
    assert header == ["dataset", "bs_id", "main_id", "concept", "info", "label", "unit", "value"]
    got = sorted(tuple(None if v == "" else v for v in r) for r in lines)
    want = sorted(tuple(None if v in (None, "") else str(v) for v in r) for r in ROWS)
    assert got == want


def test_json_records_keep_nulls(spark):
    table = spark.createDataFrame(ROWS, SCHEMA)
    records = {r.bs_id: json.loads(r.record) for r in reports.json_records(table, ["dataset", "bs_id"]).collect()}
    assert records[2]["info"] is None and "value" in records[2] and records[1]["value"] == 1.5
    assert set(records[1]) == {"dataset", "bs_id", "main_id", "concept", "info", "label", "unit", "value"}


def test_document_files_are_written_per_filing(spark, scratch):
    docs = spark.createDataFrame([("2016q4", "a1", '{"name": "É"}'), ("2016q4", "a2", "{}")],
                                 "dataset string, adsh string, json string")
    manifest = {r.adsh: r.bytes for r in write_document_files(docs, f"{scratch}/exportFiles").collect()}
    assert manifest == {"a1": len('{"name": "É"}'.encode("utf-8")), "a2": 2}
    with open(f"{scratch}/exportFiles/2016q4/a1.json", encoding="utf-8") as handle:
        assert json.load(handle) == {"name": "É"}


def test_reloading_one_dataset_leaves_others(spark, scratch):
    good = '{"startDate": "2016-01-31", "endDate": "2016-04-29", "year": 2016, "quarter": "Q1", "data": {"bs": []}}'
    files = spark.createDataFrame(
        [("exportFiles/2016q1/a.json", good), ("exportFiles/2016q1/b.json", good), ("exportFiles/2016q2/c.json", good)],
        "path string, content string").withColumn("modified", F.current_timestamp())
    jobs.load_landing(files, scratch)
    only_b = files.where(F.col("path") != "exportFiles/2016q1/a.json").where(F.col("path").contains("2016q1"))
    jobs.load_landing(only_b, scratch, datasets=["2016q1"])
    rows = sorted((r.dataset, r.adsh, r.id) for r in spark.read.parquet(f"{scratch}/landing").collect())
    assert rows == [("2016q1", "b", 1), ("2016q2", "c", 1)]


def test_replacing_a_dataset_clears_a_statement_that_became_empty(spark, scratch):
    from ledgerlake.plans.store import replace_partitions

    schema = "dataset string, statement string, item_id bigint, value double"
    before = spark.createDataFrame([("d1", "bs", 1, 1.0), ("d1", "cf", 1, 2.0), ("d2", "cf", 1, 3.0)], schema)
    replace_partitions(before, f"{scratch}/facts", ["dataset", "statement"], ["d1", "d2"], ["item_id"])
    after = spark.createDataFrame([("d1", "bs", 1, 9.0)], schema)
    replace_partitions(after, f"{scratch}/facts", ["dataset", "statement"], ["d1"], ["item_id"])
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/facts").select(
        "dataset", "statement", "item_id", "value").collect())
    assert rows == [("d1", "bs", 1, 9.0), ("d2", "cf", 1, 3.0)]


def test_rebuilding_one_dataset_replaces_only_its_documents(spark, scratch):
    from tests.golden import raw_tables

    raw = raw_tables(spark, copies=2)
    jobs.backfill_job(raw, scratch)
    # d0 again, now with every filing rejected: its documents must disappear, d1's must stay.
    no_tickers = raw.__class__(raw.submissions, raw.num_facts, raw.presentations, raw.tag_docs,
                               raw.tickers.where("false"))
    written = jobs.build_documents_job(no_tickers, "d0", scratch)
    assert written.count() == 0
    stored = sorted((r.dataset, r.adsh) for r in spark.read.parquet(f"{scratch}/documents").collect())
    assert stored == [("d1", "f1"), ("d1", "f2"), ("d1", "f3")]
    assert {r.path for r in read_exported_files(spark, scratch).collect()} == {f"exportFiles/d1/f{i}.json" for i in (1, 2, 3)}
