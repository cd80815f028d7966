"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage is a function of ``(spark, docs, folder)``; ``run`` writes its result
as Parquet into the shared checkpoint folder and hands the reread table to the next stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import decontaminate, mixing, quality_model, sharding, simhash
from ledgerlake.llm.queries import held_out
from ledgerlake.llm.texts import stored
from ledgerlake.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.7; it learns from the stored labels."""
    model = quality_model.fit(docs, read_table(spark, folder, "labels").where(~held_out()))
    return quality_model.keep_good(docs, model, least=0.7)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked within 3 bits of SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, words=3, radius=3)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return decontaminate.decontaminate(docs, read_table(spark, folder, "benchmark"), action="documents")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that sources reach their target shares; some are left out, some repeat up to three times."""
    return mixing.mix_sources(docs).drop("mix_shard", "mix_order")


def shard_by_bytes(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its training shard and its place in the shard's shuffled order."""
    return sharding.assign_shards(docs, shards=16, seed=7)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("source mix", mix_to_weights),
    ("sharding", shard_by_bytes),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
