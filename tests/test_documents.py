import json

from pyspark.sql import functions as F

from ledgerlake.operators import documents, warehouse
from ledgerlake.plans.convert import convert
from ledgerlake.sources import documents as docsrc
from tests.golden import raw_tables

# Made-up export files: a good document, a rewritten one, a truncated one, stray names.
GOOD = {"startDate": "2016-01-31", "endDate": "2016-04-29", "year": 2016, "quarter": "Q1", "symbol": "ACME",
        "name": "ACMÉ CORP", "country": "US", "city": None,
        "data": {"bs": [{"label": "L", "concept": "Assets", "info": "I", "unit": "USD", "value": 5}], "cf": []}}
FILES = [
    ("exportFiles/2016q1/a1.json", "2016-05-01 00:00:00", json.dumps(GOOD)),
    ("exportFiles/2016q1/a2.json", "2016-05-01 00:00:00", json.dumps({**GOOD, "endDate": "2016-9-3"})),
    ("exportFiles/2016q1/a2.json", "2016-06-01 00:00:00", json.dumps({**GOOD, "endDate": "2016-02-30", "data": None})),
    ("exportFiles/2016q1/a3.json", "2016-05-01 00:00:00", '{"startDate": "2016-'),
    ("exportFiles/2016q1/a4.json.tmp", "2016-05-01 00:00:00", json.dumps(GOOD)),
    ("exportFiles/2016q1/a5.JSON", "2016-05-01 00:00:00", json.dumps(GOOD)),
    ("exportFiles/2016q2/b1.json", "2016-08-01 00:00:00", json.dumps({**GOOD, "Year": 1999})),
    ("exportFiles/2016q2/b1.json", "2016-08-01 00:00:00", json.dumps({**GOOD, "Year": 1999})),
]


def _files(spark):
    return spark.createDataFrame(FILES, "path string, modified string, content string").withColumn(
        "modified", F.col("modified").cast("timestamp"))


def test_read_and_quarantine_partition_the_paths(spark):
    files = _files(spark)
    read = {(r.dataset, r.adsh): r for r in docsrc.read_json_documents(files).collect()}
    bad = {r.path: r.reason for r in docsrc.quarantine_documents(files).collect()}
    assert sorted(read) == [("2016q1", "a1"), ("2016q1", "a2"), ("2016q2", "b1")]
    assert bad == {"exportFiles/2016q1/a3.json": "parse", "exportFiles/2016q1/a4.json.tmp": "name",
                   "exportFiles/2016q1/a5.JSON": "name"}
    a2 = read[("2016q1", "a2")]
    assert a2.enddate == "2016-02-30" and a2.bs is None and a2.ic is None  # latest version wins
    a1 = read[("2016q1", "a1")]
    assert a1.name == "ACMÉ CORP" and a1.city is None and a1.ic is None and a1.cf == []
    assert read[("2016q2", "b1")].year == 2016  # keys are case-sensitive


def test_serialized_documents_round_trip(spark):
    conv = convert(raw_tables(spark))
    text = {r.adsh: json.loads(r.json) for r in conv.serialized.collect()}
    assert set(text["f1"]) == {"startDate", "endDate", "year", "quarter", "symbol", "name", "country", "city", "data"}
    assert text["f2"]["city"] is None and text["f1"]["startDate"] == "2016-11-30"
    assert [i["value"] for i in text["f1"]["data"]["bs"]] == [100, 50]
    files = conv.serialized.select(
        F.concat(F.lit("exportFiles/"), "dataset", F.lit("/"), "adsh", F.lit(".json")).alias("path"),
        F.current_timestamp().alias("modified"), F.col("json").alias("content"))
    back = warehouse.landing_from_documents(docsrc.read_json_documents(files))
    direct = warehouse.landing_from_documents(conv.documents)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, direct.collect()))
    assert documents.DOCUMENT_COLUMNS[0] == "dataset"


def test_files_of_a_folder_are_parsed_without_shuffling_their_contents(spark):
    files = spark.createDataFrame([("e/d/a.json", '{"year": 1}'), ("e/d/b.json", "{")], "path string, content string").withColumn(
        "modified", F.current_timestamp())
    single, latest = (docsrc.classify_documents(files, versions) for versions in (False, True))
    assert "Exchange" not in single._jdf.queryExecution().executedPlan().toString()
    rows = [{(r.path, r.reason, r.document and r.document.year) for r in df.collect()} for df in (single, latest)]
    assert rows[0] == rows[1] == {("e/d/a.json", None, 1), ("e/d/b.json", "parse", None)}
