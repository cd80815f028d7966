"""Landing table, filing header table and statement fact tables.

Ids are deterministic: a filing's id is the rank of its ``adsh`` within its
dataset, and an item's id numbers the dataset's items of one statement by
filing id, then position.  Both come from :func:`dense_sequence`, so no
dataset is ever numbered inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.functions.dates import parse_iso_date
from ledgerlake.operators.sequence import dense_sequence
from ledgerlake.options import STATEMENTS
from ledgerlake.schemas import FACT_COLUMNS, LANDING_COLUMNS, MAIN_COLUMNS
from ledgerlake.session import stored

ITEM_FIELDS = ["concept", "info", "label", "unit"]


def _with_filing_ids(documents: DataFrame) -> DataFrame:
    """Documents with ``id`` and, per statement, the count of that dataset's items before them."""
    # A NULL array holds no items (size() of NULL is NULL or -1 depending on settings).
    keys = documents.select("dataset", "adsh", *[F.greatest(F.coalesce(F.size(s), F.lit(0)), F.lit(0))
                                                 .cast("long").alias(f"n_{s}") for s in STATEMENTS])
    numbered = dense_sequence(keys, ["dataset"], ["adsh"], name="id",
                              weights={f"off_{s}": f"n_{s}" for s in STATEMENTS})
    return documents.join(numbered.drop(*[f"n_{s}" for s in STATEMENTS]), ["dataset", "adsh"], "inner")


def landing_from_documents(documents: DataFrame) -> DataFrame:
    """Landing rows from read documents (text dates) or converted ones (date columns).

    Input columns: dataset, adsh, startdate, enddate, year, quarter, symbol,
    name, country, city, bs, cf, ic.
    """
    return landing_with_offsets(documents).select(*LANDING_COLUMNS)


def landing_with_offsets(documents: DataFrame) -> DataFrame:
    numbered = _with_filing_ids(documents)

    def as_date(name: str) -> F.Column:
        dtype = dict(documents.dtypes)[name]
        return parse_iso_date(F.col(name)) if dtype == "string" else F.col(name)

    return numbered.select(
        "dataset", "adsh", "id", "city", "country", "bs", "cf", "ic",
        as_date("enddate").alias("enddate"), "name", F.col("quarter").alias("secquarter"),
        as_date("startdate").alias("startdate"), "symbol", F.col("year").cast("int").alias("secyear"),
        *[f"off_{s}" for s in STATEMENTS])


def main_table(landing: DataFrame) -> DataFrame:
    """Filing headers: landing without the nested data, ``id`` named ``main_id``."""
    return landing.withColumnRenamed("id", "main_id").select(*MAIN_COLUMNS)


def flatten_statement(landing: DataFrame, statement: str) -> DataFrame:
    """One row per element of the statement's array, numbered densely per dataset.

    ``landing`` must carry the ``off_<statement>`` column of
    :func:`landing_with_offsets`; without it, offsets are computed here.
    """
    if f"off_{statement}" not in landing.columns:
        landing = landing_with_offsets(landing.withColumnRenamed("secyear", "year")
                                       .withColumnRenamed("secquarter", "quarter").drop("id"))
    exploded = landing.select("dataset", "adsh", F.col("id").alias("main_id"), f"off_{statement}",
                              F.posexplode(statement).alias("pos", "item"))
    item_id = (F.col(f"off_{statement}") + F.col("pos") + 1).cast("long")
    return exploded.select("dataset", item_id.alias(f"{statement}_id"), "main_id", "adsh",
                           *[F.col(f"item.{c}").alias(c) for c in ITEM_FIELDS],
                           F.col("item.value").cast("double").alias("value"))


def statement_facts(landing: DataFrame) -> DataFrame:
    """The three flattened statements as one fact table with a ``statement`` column."""
    parts = [flatten_statement(landing, s).withColumnRenamed(f"{s}_id", "item_id")
             .withColumn("statement", F.lit(s)) for s in STATEMENTS]
    facts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return facts.select(*FACT_COLUMNS)


def statement_tables_from_items(items: DataFrame, headers: DataFrame,
                                fields: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(main, facts)`` straight from line items and filing headers, without nesting.

    Equal to building documents, loading them and flattening them: main ids
    rank ``adsh`` per dataset, and item ids rank ``(adsh, line_no)`` per dataset
    and statement, which is the order of filing id, then array position.
    Skipping the per-filing arrays means no filing is ever gathered into one row.
    ``fields`` is passed on to :func:`facts_from_items`.
    """
    main = main_from_headers(headers)
    return main, facts_from_items(items, main, fields)


def main_from_headers(headers: DataFrame) -> DataFrame:
    """``main`` rows from accepted filing headers: ``main_id`` ranks ``adsh`` within its dataset."""
    return dense_sequence(
        headers.select("dataset", "adsh", "city", "country", "enddate", "name", "secquarter", "startdate",
                       "symbol", "secyear"),
        ["dataset"], ["adsh"], name="main_id").select(*MAIN_COLUMNS)


def facts_from_items(items: DataFrame, main: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Fact rows from line items, numbered per dataset and statement by ``(adsh, line_no)``.

    Only the filings' item counts are numbered across a dataset; an item adds its place within its filing.
    With ``fields``, the facts have only these of the items' fields, and the items are computed once and
    stored.  Without it they have all, and the items are computed for the counts and again for the rows,
    which avoids storing their long texts.
    """
    filing = ["dataset", "statement", "adsh"]
    place = F.row_number().over(Window.partitionBy(*filing).orderBy("line_no"))
    placed = items.select(*filing, *ITEM_FIELDS, F.col("value").cast("double").alias("value"), place.alias("place"))
    if fields is not None:
        items = placed = stored(placed.select(*filing, *fields, "place"), "items")
    counts = items.groupBy(*filing).agg(F.count(F.lit(1)).alias("n"))
    before = dense_sequence(counts, ["dataset", "statement"], ["adsh"], weights={"before": "n"}).select(*filing, "before")
    starts = before.join(main.select("dataset", "adsh", "main_id"), ["dataset", "adsh"])
    facts = placed.join(starts, filing).withColumn("item_id", F.col("before") + F.col("place"))
    return facts.select(*[c for c in FACT_COLUMNS if c in facts.columns])


def statement_view(facts: DataFrame, statement: str) -> DataFrame:
    """One statement's rows in its own layout (``bs_id`` etc.)."""
    return (facts.where(F.col("statement") == statement)
            .select("dataset", F.col("item_id").alias(f"{statement}_id"), "main_id", "adsh",
                    *ITEM_FIELDS, "value"))
