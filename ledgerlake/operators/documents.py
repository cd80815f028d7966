"""Nested filing documents: three statement arrays per accepted filing.

Grouping is by ``(dataset, adsh)``; ``collect_list`` aggregates partially on
the map side.  A document is by definition one row per filing, so one filing's
items must fit in a task's memory (real filings carry at most a few thousand).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlake.options import STATEMENTS
from ledgerlake.schemas import ITEM_DDL

DOCUMENT_COLUMNS = ["dataset", "adsh", "startdate", "enddate", "year", "quarter", "symbol", "name",
                    "country", "city", "bs", "cf", "ic"]


def _empty_items() -> F.Column:
    return F.array().cast(f"array<{ITEM_DDL}>")


def nest_statements(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Each accepted filing's items gathered into ``bs``, ``cf``, ``ic`` arrays in line order.

    Filings without items get three empty arrays, never NULL.
    """
    item = F.struct("label", "concept", "info", "unit", F.col("value").cast("bigint").alias("value"))
    aggs = [F.array_sort(F.collect_list(F.when(F.col("statement") == s, F.struct("line_no", item.alias("item")))))
            .alias(s) for s in STATEMENTS]
    grouped = items.groupBy("dataset", "adsh").agg(*aggs)
    grouped = grouped.select("dataset", "adsh", *[F.transform(s, lambda e: e["item"]).alias(s) for s in STATEMENTS])
    nested = headers.select("dataset", "adsh").join(grouped, ["dataset", "adsh"], "left")
    return nested.select("dataset", "adsh", *[F.coalesce(s, _empty_items()).alias(s) for s in STATEMENTS])


def filing_documents(headers: DataFrame, nested: DataFrame) -> DataFrame:
    """Header fields plus statement arrays: one document row per accepted filing."""
    head = headers.select("dataset", "adsh", "startdate", "enddate", F.col("secyear").alias("year"),
                          F.col("secquarter").alias("quarter"), "symbol", "name", "country", "city")
    return head.join(nested, ["dataset", "adsh"], "inner").select(*DOCUMENT_COLUMNS)


def document_json(documents: DataFrame) -> F.Column:
    """The JSON text of a document row: ISO dates, NULLs written as null."""
    body = F.struct(
        F.date_format("startdate", "yyyy-MM-dd").alias("startDate"),
        F.date_format("enddate", "yyyy-MM-dd").alias("endDate"),
        "year", "quarter", "symbol", "name", "country", "city",
        F.struct("bs", "cf", "ic").alias("data"))
    return F.to_json(body, {"ignoreNullFields": "false"})


def serialize_documents(documents: DataFrame) -> DataFrame:
    """One ``(dataset, adsh, json)`` row per document."""
    return documents.select("dataset", "adsh", document_json(documents).alias("json"))
