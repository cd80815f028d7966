"""Readers of the stacked raw filing tables stored as Parquet.

Each quarterly drop's four tab-separated files are stored stacked over all
drops with a ``dataset`` column and a ``line_no`` giving each line's position;
the ticker map is shared by all drops.  Reads are lazy, so later filters on
``dataset`` and the columns a job uses reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class RawTables:
    """The five raw inputs of a conversion."""

    submissions: DataFrame
    num_facts: DataFrame
    presentations: DataFrame
    tag_docs: DataFrame
    tickers: DataFrame

    def only_dataset(self, dataset: str) -> "RawTables":
        """The same inputs restricted to one drop; the ticker map stays shared."""
        pick = F.col("dataset") == F.lit(dataset)
        return replace(self, submissions=self.submissions.where(pick),
                       num_facts=self.num_facts.where(pick),
                       presentations=self.presentations.where(pick),
                       tag_docs=self.tag_docs.where(pick))


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(*(read_table(spark, folder, name) for name in
                       ("submissions", "num_facts", "presentations", "tag_docs", "tickers")))
