"""Text normalization rules for codes, symbols and labels."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ledgerlake.functions.numbers import strip_blanks


def fiscal_period_code(fp: Column) -> Column:
    """Fiscal period with all white space removed, upper-cased (`` q1 `` -> ``Q1``)."""
    return F.upper(F.regexp_replace(fp, r"\s", ""))


def ticker_symbol(symbol: Column) -> Column:
    """Trimmed symbol cut before its first space, upper-cased (`` abcd pr`` -> ``ABCD``)."""
    return F.upper(F.substring_index(strip_blanks(symbol), " ", 1))


def statement_code(stmt: Column) -> Column:
    """Presentation statement code with surrounding white space removed, case kept."""
    return strip_blanks(stmt)


def display_label(plabel: Column) -> Column:
    """Display label with double quotes replaced by single quotes."""
    return F.translate(plabel, '"', "'")


# Text that pandas' default CSV reader turns into a missing value.
PANDAS_MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                         "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

# Longest value pandas prints in full; longer ones keep this many characters minus three, then "...".
DISPLAY_WIDTH = 50


def read_as_missing(text: Column) -> Column:
    """True when the text is NULL or a token pandas' reader treats as missing."""
    return text.isNull() | text.isin(*PANDAS_MISSING_TOKENS)


def legacy_missing_as_nan(text: Column) -> Column:
    """NULL and missing tokens spelled ``nan``, as a missing header field or unit was written."""
    return F.when(read_as_missing(text), F.lit("nan")).otherwise(text)


def legacy_display_lines(values: Column) -> Column:
    """An array of strings rendered as pandas' ``Series.to_string(index=False)`` printed it.

    Missing values show as ``NaN``; tabs, newlines and carriage returns are
    escaped; values longer than 50 characters keep 47 plus ``...``; every value
    is right-aligned to the widest; lines are joined by newlines; an empty
    array gives ``Series([], )``.
    """
    def one(v: Column) -> Column:
        shown = F.when(read_as_missing(v), F.lit("NaN")).otherwise(
            F.replace(F.replace(F.replace(v, F.lit("\t"), F.lit("\\t")), F.lit("\n"), F.lit("\\n")),
                      F.lit("\r"), F.lit("\\r")))
        return F.when(F.char_length(shown) > DISPLAY_WIDTH,
                      F.concat(F.substring(shown, 1, DISPLAY_WIDTH - 3), F.lit("..."))).otherwise(shown)

    shown = F.transform(values, one)
    width = F.aggregate(shown, F.lit(0), lambda acc, s: F.greatest(acc, F.char_length(s)))
    padded = F.transform(shown, lambda s: F.lpad(s, width, " "))
    return F.when(F.size(values) == 0, F.lit("Series([], )")).otherwise(F.array_join(padded, "\n"))
