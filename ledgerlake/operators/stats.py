"""Conversion counts per filing and per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlake.options import STATEMENTS


def conversion_stats(documents: DataFrame, numeric_counts: DataFrame, serialized: DataFrame) -> DataFrame:
    """Per converted filing: numeric facts, items per statement, and document size in KiB."""
    sizes = documents.select("dataset", "adsh", *[F.size(s).cast("long").alias(f"{s}_items") for s in STATEMENTS])
    kib = serialized.select("dataset", "adsh", F.floor(F.char_length("json") / 1024).cast("long").alias("json_kib"))
    joined = sizes.join(numeric_counts, ["dataset", "adsh"], "left").join(kib, ["dataset", "adsh"], "left")
    return joined.select(
        "dataset", "adsh", F.coalesce("numeric_facts", F.lit(0)).cast("long").alias("numeric_facts"),
        (F.col("bs_items") + F.col("cf_items") + F.col("ic_items")).alias("items"),
        "bs_items", "cf_items", "ic_items", "json_kib")


def dataset_summary(submissions: DataFrame, classified: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Per dataset: lines and filings read, filings written and rejected by reason, items kept.

    ``item_counts`` holds ``(dataset, items)``.
    """
    lines = submissions.groupBy("dataset").agg(F.count(F.lit(1)).alias("lines_read"))
    filings = classified.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("filings_read"),
        F.count_if(F.col("reason").isNull()).alias("written"),
        F.count_if(F.col("reason") == "period").alias("rejected_period"),
        F.count_if(F.col("reason") == "fiscal_period").alias("rejected_fiscal_period"),
        F.count_if(F.col("reason") == "ticker").alias("rejected_ticker"))
    out = lines.join(filings, "dataset", "inner").join(item_counts.select("dataset", "items"), "dataset", "left")
    return out.select("dataset", "lines_read", "filings_read", "written", "rejected_period",
                      "rejected_fiscal_period", "rejected_ticker",
                      F.coalesce("items", F.lit(0)).cast("long").alias("items"))
