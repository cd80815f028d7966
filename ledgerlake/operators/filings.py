"""Ticker choice, filing headers and rejected filings.

A filing (one ``(dataset, adsh)``) is converted when its period is a date, its
fiscal period is a known code, and its company has a ticker line.  The first
failing test names the rejection.  Only the first submissions line of a filing
counts; repeated lines are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlake.functions.dates import parse_compact_date, period_end_date
from ledgerlake.functions.numbers import fiscal_year
from ledgerlake.functions.text import fiscal_period_code, ticker_symbol
from ledgerlake.options import FISCAL_PERIOD_MONTHS

REJECTION_REASONS = ("period", "fiscal_period", "ticker")

HEADER_COLUMNS = ["dataset", "adsh", "cik", "startdate", "enddate", "secyear", "secquarter",
                  "symbol", "name", "country", "city"]


def first_ticker(tickers: DataFrame) -> DataFrame:
    """One row per listed company: the symbol on its first ticker line, normalized.

    ``min`` over ``(line_no, symbol)`` is a partial aggregate, so the map side
    reduces each company to one row before the shuffle.
    """
    first = (tickers.where(F.col("cik").isNotNull())
             .groupBy("cik")
             .agg(F.min(F.struct("line_no", "symbol")).alias("first")))
    return first.select("cik", ticker_symbol(F.col("first.symbol")).alias("symbol"),
                        F.col("first.line_no").alias("line_no"))


def first_submission_lines(submissions: DataFrame) -> DataFrame:
    """One row per ``(dataset, adsh)``: the submissions line with the smallest line_no."""
    cols = ["line_no", "cik", "name", "countryma", "cityma", "period", "fy", "fp", "filed"]
    first = (submissions.groupBy("dataset", "adsh")
             .agg(F.min(F.struct(*cols)).alias("first")))
    return first.select("dataset", "adsh", *[F.col(f"first.{c}").alias(c) for c in cols])


def classify_filings(submissions: DataFrame, tickers: DataFrame) -> DataFrame:
    """Every filing with its cleaned header fields and ``reason`` (NULL when accepted).

    The ticker map is one row per company; Adaptive Query Execution broadcasts
    it when its measured size allows and keeps a shuffle join otherwise.
    """
    symbols = first_ticker(tickers).select("cik", "symbol", F.lit(True).alias("listed"))
    lines = first_submission_lines(submissions)
    start = parse_compact_date(F.col("period"))
    code = fiscal_period_code(F.col("fp"))
    known_code = code.isin(*FISCAL_PERIOD_MONTHS)
    joined = lines.join(symbols, "cik", "left")
    return joined.select(
        "dataset", "adsh", "cik",
        start.alias("startdate"),
        period_end_date(start, code).alias("enddate"),
        fiscal_year(F.col("fy")).alias("secyear"),
        code.alias("secquarter"),
        "symbol",
        "name",
        F.col("countryma").alias("country"),
        F.col("cityma").alias("city"),
        "filed",
        F.when(start.isNull(), "period")
        .when(~F.coalesce(known_code, F.lit(False)), "fiscal_period")
        .when(F.col("listed").isNull(), "ticker").alias("reason"),
    )


def filing_headers(submissions: DataFrame, tickers: DataFrame) -> DataFrame:
    """Cleaned header of every accepted filing."""
    return (classify_filings(submissions, tickers)
            .where(F.col("reason").isNull())
            .select(*HEADER_COLUMNS))


def rejected_filings(submissions: DataFrame, tickers: DataFrame) -> DataFrame:
    """Every rejected filing with the first failing reason."""
    return (classify_filings(submissions, tickers)
            .where(F.col("reason").isNotNull())
            .select("dataset", "adsh", "cik", "reason"))


def rejection_counts(rejected: DataFrame) -> DataFrame:
    """Rejections per dataset and reason."""
    return rejected.groupBy("dataset", "reason").agg(F.count(F.lit(1)).alias("filings"))


def check_symbol_length(headers: DataFrame, low: int = 1, high: int = 19) -> DataFrame:
    """Accepted filings whose symbol is shorter than ``low`` or longer than ``high`` characters.

    A warning only: the filings stay accepted.  NULL symbols are not flagged.
    """
    length = F.char_length("symbol")
    return (headers.where(F.col("symbol").isNotNull() & ((length < low) | (length > high)))
            .select("dataset", "adsh", "symbol", length.cast("int").alias("symbol_length")))
