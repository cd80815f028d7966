"""Rows made up to hit the edges of file formats, and rebuilds that shrink."""

import json

from pyspark.sql import functions as F
from ledgerlake.plans.jobs import load_landing, write_statement_tables
from ledgerlake.plans.store import write_csv
from ledgerlake.sources import documents


def test_text_after_the_object_is_not_a_document(spark):
    good = ['{"year":1}', ' {"a":{"b":[1,"}]"]}} \n']
    bad = ['{"year":1} xyz', '{"year":1}{"year":2}', '{"year":1},{"year":2}', '{"a":1}]', '{"a":1}}', '{"a":1},"b":2', "[1]", "{"]
    rows = [(f"exportFiles/2016q4/{i}.json", i, text) for i, text in enumerate(good + bad)]
    files = spark.createDataFrame(rows, "path string, modified long, content string")
    assert {r.modified for r in documents.quarantine_documents(files).collect()} == set(range(len(good), len(rows)))


def test_documents_may_hold_text_of_any_length(spark):
    text = "x" * 21_000_000
    files = spark.createDataFrame([("exportFiles/2016q4/a.json", 1, json.dumps({"name": text, "year": 2016}))], "path string, modified long, content string")
    row, = documents.read_json_documents(files).select(F.length("name").alias("n"), "year").collect()
    assert tuple(row) == (len(text), 2016)


def test_csv_keeps_outer_blanks(spark, scratch):
    rows = [(" a ", 1), ("b,\"c\"\t", 2), (None, 3)]
    write_csv(spark.createDataFrame(rows, "t string, n int"), f"{scratch}/csv")
    back = spark.read.option("escape", '"').schema("t string, n int").csv(f"{scratch}/csv").where("n is not null")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows


def test_a_full_rebuild_leaves_nothing_old(spark, scratch):
    def files(filings):
        item = [{"label": "l", "concept": "c", "info": "i", "unit": "USD", "value": 1}]
        rows = []
        for dataset, adsh, cf in filings:
            doc = {"startDate": "2016-01-01", "endDate": "2016-03-31", "year": 2016, "quarter": "Q1", "symbol": "X", "name": "N",
                   "country": "US", "city": "C", "data": {"bs": item, "cf": item if cf else [], "ic": []}}
            rows.append((f"exportFiles/{dataset}/{adsh}.json", "2020-01-01", json.dumps(doc)))
        return spark.createDataFrame(rows, "path string, modified string, content string").withColumn("modified", F.to_timestamp("modified"))

    write_statement_tables(load_landing(files([("2016q1", "a", True), ("2016q2", "b", True)]), scratch), scratch)
    facts = write_statement_tables(load_landing(files([("2016q1", "a", False)]), scratch), scratch)
    assert [(r.dataset, r.statement) for r in facts.collect()] == [("2016q1", "bs")]
