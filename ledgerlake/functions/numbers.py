"""Numeric text rules for fact values and fiscal years."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Optional sign, digits with optional fraction (or a fraction alone), optional exponent.
NUMERIC_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A number of at most 18 whole digits without blanks or an exponent: its whole part fits a bigint.
PLAIN_PATTERN = r"^[+-]?[0-9]{1,18}(\.[0-9]*)?\z"


# The characters Java's \s matches: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def numeric_text(text: Column) -> Column:
    """The trimmed text when it is a plain decimal number, else NULL.

    ``12d``, ``1,250``, ``NaN``, ``Infinity``, ``NA``, empty and NULL are not numbers.
    """
    trimmed = strip_blanks(text)
    return F.when(trimmed.rlike(NUMERIC_PATTERN), trimmed)


def whole_number(text: Column) -> Column:
    """Numeric text truncated toward zero as bigint; NULL when not numeric or out of range.

    -12.9 gives -12, 0.75 gives 0, 1e20 gives NULL.  The text itself is cut, so no digit is ever rounded up.
    """
    number = numeric_text(text)
    plain = F.regexp_replace(number, r"\..*$", "")
    whole = F.when(plain.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(plain.try_cast("bigint"))
    general = F.when(number.rlike("[eE]"), _scaled_whole(number)).otherwise(whole)
    # Nearly all values are short plain numbers, which one test tells; each further one takes as long again.
    return F.when(text.rlike(PLAIN_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint")).otherwise(general)


def _scaled_whole(number: Column) -> Column:
    """Whole part of a number with an exponent: its digits up to where the exponent moves the point."""
    before = F.regexp_extract(number, r"^[+-]?([0-9]*)", 1)
    digits = F.concat(before, F.regexp_extract(number, r"\.([0-9]*)", 1))
    leading = F.regexp_replace(digits, "^0+", "")
    power = F.regexp_extract(number, r"[eE]([+-]?[0-9]+)$", 1)
    point = F.length(before) + power.try_cast("bigint") - F.length(digits) + F.length(leading)
    sign = F.when(number.startswith("-"), "-").otherwise("")
    return (F.when((leading == "") | (point <= 0) | (point.isNull() & power.startswith("-")), F.lit(0).cast("bigint"))
            .when(point <= 19, F.concat(sign, F.rpad(F.substring(leading, F.lit(1), point.cast("int")), point.cast("int"), "0"))
                  .try_cast("bigint")))


def exact_number(text: Column) -> Column:
    """Numeric text rounded half away from zero to decimal(28,4); NULL when it does not fit."""
    return numeric_text(text).try_cast("decimal(28,4)")


def fiscal_year(text: Column) -> Column:
    """Fiscal year as int, truncated toward zero; 0 when NULL or not numeric."""
    return F.coalesce(whole_number(text).try_cast("int"), F.lit(0))


def integer_text(text: Column) -> Column:
    """Text of an optionally signed integer as int, NULL otherwise."""
    trimmed = strip_blanks(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))
