"""The conversion of raw filing tables into nested documents, as one lazy plan.

Every rule applies within a dataset (all keys start with ``dataset``) except
the ticker map, which is shared, so converting all drops at once equals
converting each on its own.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, functions as F

from ledgerlake.operators import documents as docs
from ledgerlake.functions.text import legacy_missing_as_nan
from ledgerlake.operators import facts, filings, stats
from ledgerlake.options import DEFAULT, ConvertOptions
from ledgerlake.sources.tables import RawTables


class Conversion:
    """Lazy DataFrames of one conversion run over ``raw``."""

    def __init__(self, raw: RawTables, options: ConvertOptions = DEFAULT):
        self.raw = raw
        self.options = options

    @cached_property
    def classified(self) -> DataFrame:
        return filings.classify_filings(self.raw.submissions, self.raw.tickers)

    @cached_property
    def headers(self) -> DataFrame:
        return filings.filing_headers(self.raw.submissions, self.raw.tickers)

    @cached_property
    def rejected(self) -> DataFrame:
        return filings.rejected_filings(self.raw.submissions, self.raw.tickers)

    @cached_property
    def items(self) -> DataFrame:
        return facts.line_items(self.raw.num_facts, self.raw.presentations, self.raw.tag_docs,
                                self.headers, self.options)

    @cached_property
    def dropped(self) -> DataFrame:
        return facts.dropped_facts(self.raw.num_facts, self.raw.presentations, self.headers, self.options)

    @cached_property
    def nested(self) -> DataFrame:
        return docs.nest_statements(self.items, self.headers)

    @cached_property
    def documents(self) -> DataFrame:
        headers = self.headers
        if self.options.legacy_text:
            for name in ("name", "country", "city"):
                headers = headers.withColumn(name, legacy_missing_as_nan(F.col(name)))
        return docs.filing_documents(headers, self.nested)

    @cached_property
    def serialized(self) -> DataFrame:
        return docs.serialize_documents(self.documents)

    def serialize_documents_of(self, documents: DataFrame) -> DataFrame:
        return docs.serialize_documents(documents)

    def conversion_stats(self) -> DataFrame:
        return stats.conversion_stats(self.documents, facts.numeric_fact_counts(self.raw.num_facts),
                                      self.serialized)

    def dataset_summary(self) -> DataFrame:
        counts = self.items.groupBy("dataset").agg(F.count(F.lit(1)).alias("items"))
        return stats.dataset_summary(self.raw.submissions, self.classified, counts)


def convert(raw: RawTables, options: ConvertOptions = DEFAULT, dataset: str | None = None) -> Conversion:
    """Conversion of every dataset in ``raw``, or only of ``dataset``."""
    return Conversion(raw.only_dataset(dataset) if dataset else raw, options)
