"""Date rules for filing periods and document dates."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ledgerlake.options import FISCAL_PERIOD_MONTHS


def parse_compact_date(text: Column) -> Column:
    """The first eight characters as a ``yyyyMMdd`` date, NULL when they are not one.

    ``20160930.0`` reads as 2016-09-30; ``20160230``, ``2016-09-30`` and NULL give NULL.
    """
    head = F.substring(text, 1, 8)
    return F.when(head.rlike("^[0-9]{8}$"), F.try_to_date(head, "yyyyMMdd"))


def parse_compact_date_exact(text: Column) -> Column:
    """Whole text as a ``yyyyMMdd`` date, NULL otherwise."""
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def parse_iso_date(text: Column) -> Column:
    """Strict ``yyyy-MM-dd``: ``2016-9-3``, ``2016-02-30`` or a time suffix give NULL."""
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def period_months(fiscal_period: Column) -> Column:
    """Months covered by a normalized fiscal-period code, NULL for unknown codes."""
    expr = None
    for code, months in FISCAL_PERIOD_MONTHS.items():
        expr = (F.when(fiscal_period == code, F.lit(months)) if expr is None
                else expr.when(fiscal_period == code, F.lit(months)))
    return expr


def period_end_date(start: Column, fiscal_period: Column) -> Column:
    """Start plus the period's months (day clamped to month end), minus one day.

    2016-11-30 in Q3 ends 2017-02-27; 2016-09-30 in Q3 ends 2016-12-29.
    """
    return F.date_sub(F.add_months(start, period_months(fiscal_period)), 1)
