"""Schemas of the raw tables, the nested filing document and the built tables."""

from __future__ import annotations

from pyspark.sql import types as T

ITEM = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("concept", T.StringType()),
    T.StructField("info", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("value", T.LongType()),
])
ITEMS = T.ArrayType(ITEM)
ITEM_DDL = "struct<label:string,concept:string,info:string,unit:string,value:bigint>"

# The exported JSON document, with dates kept as text so a bad one becomes NULL
# only when the landing table parses it.
DOCUMENT = T.StructType([
    T.StructField("startDate", T.StringType()),
    T.StructField("endDate", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("bs", ITEMS), T.StructField("cf", ITEMS), T.StructField("ic", ITEMS)])),
])

# Raw tables: every value is the text of the file, except line_no and cik.
SUBMISSIONS = ("line_no bigint, dataset string, adsh string, cik bigint, name string, sic string, "
               "countryba string, countryma string, cityma string, form string, period string, "
               "fy string, fp string, filed string, accepted string")
NUM_FACTS = ("line_no bigint, dataset string, adsh string, tag string, version string, coreg string, "
             "ddate string, qtrs string, uom string, value string, footnote string")
PRESENTATIONS = ("line_no bigint, dataset string, adsh string, report string, line string, stmt string, "
                 "inpth string, tag string, version string, plabel string, negating string")
TAG_DOCS = ("line_no bigint, dataset string, tag string, version string, custom string, abstract string, "
            "datatype string, crdr string, tlabel string, doc string")
TICKERS = "line_no bigint, symbol string, cik bigint"

RAW_TABLES = {
    "submissions": SUBMISSIONS,
    "num_facts": NUM_FACTS,
    "presentations": PRESENTATIONS,
    "tag_docs": TAG_DOCS,
}

# File role of each raw table inside a quarterly drop.
ROLE_TABLE = {"sub": "submissions", "num": "num_facts", "pre": "presentations", "tag": "tag_docs"}

# The files of an export, one row per filing.
MANIFEST = "dataset string, adsh string, path string, bytes long"

LANDING_COLUMNS = ["dataset", "adsh", "id", "city", "country", "bs", "cf", "ic", "enddate", "name",
                   "secquarter", "startdate", "symbol", "secyear"]
MAIN_COLUMNS = ["dataset", "main_id", "adsh", "city", "country", "enddate", "name", "secquarter",
                "startdate", "symbol", "secyear"]
FACT_COLUMNS = ["dataset", "statement", "item_id", "main_id", "adsh", "concept", "info", "label",
                "unit", "value"]

LANDING = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("adsh", T.StringType()),
    T.StructField("id", T.LongType()), T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("bs", ITEMS),
    T.StructField("cf", ITEMS), T.StructField("ic", ITEMS),
    T.StructField("enddate", T.DateType()), T.StructField("name", T.StringType()),
    T.StructField("secquarter", T.StringType()), T.StructField("startdate", T.DateType()),
    T.StructField("symbol", T.StringType()), T.StructField("secyear", T.IntegerType()),
])
MAIN = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("main_id", T.LongType()),
    T.StructField("adsh", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("enddate", T.DateType()),
    T.StructField("name", T.StringType()), T.StructField("secquarter", T.StringType()),
    T.StructField("startdate", T.DateType()), T.StructField("symbol", T.StringType()),
    T.StructField("secyear", T.IntegerType()),
])
FACTS = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("statement", T.StringType()),
    T.StructField("item_id", T.LongType()), T.StructField("main_id", T.LongType()),
    T.StructField("adsh", T.StringType()), T.StructField("concept", T.StringType()),
    T.StructField("info", T.StringType()), T.StructField("label", T.StringType()),
    T.StructField("unit", T.StringType()), T.StructField("value", T.DoubleType()),
])
