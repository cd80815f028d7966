"""Fact-value parsing against an exact Python restatement, on generated text."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import NUMERIC_PATTERN, exact_number, whole_number

BLANKS = " \t\n\x0b\f\r"


def expected_whole(text):
    """The number truncated toward zero, if it is numeric and fits 64 bits."""
    trimmed = (text or "").strip(BLANKS)
    if not re.fullmatch(NUMERIC_PATTERN.strip("^$"), trimmed):
        return None
    value = Decimal(trimmed)
    if value.adjusted() > 30 and value:
        return None
    whole = int(value)
    return whole if -2 ** 63 <= whole < 2 ** 63 else None


def expected_exact(text):
    if text is None:
        return None
    trimmed = text.strip(BLANKS)
    if not re.fullmatch(NUMERIC_PATTERN.strip("^$"), trimmed):
        return None
    try:
        with localcontext() as ctx:
            ctx.prec = 200
            value = Decimal(trimmed).quantize(Decimal("1e-4"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 24 else None


digits = st.text(alphabet="0123456789", min_size=0, max_size=22)
numeric_like = st.builds(
    lambda pad1, sign, whole, dot, frac, exp, pad2: pad1 + sign + whole + dot + frac + exp + pad2,
    st.sampled_from(["", " ", "\t", "  "]), st.sampled_from(["", "-", "+"]), digits, st.sampled_from(["", "."]),
    digits, st.one_of(st.just(""), st.builds(lambda e, s, n: e + s + str(n), st.sampled_from(["e", "E"]),
                                             st.sampled_from(["", "-", "+"]), st.integers(0, 30))),
    st.sampled_from(["", " ", "\n"]))
# made-up junk values of the kinds found in fact files
junk = st.sampled_from(["NaN", "Infinity", "-Infinity", "12d", "1,250", "NA", "abc", "", "1e", ".", "-", "1.2.3",
                        "0x1F", "١٢"])
values = st.lists(st.one_of(numeric_like, junk, st.none()), min_size=50, max_size=200)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(values)
def test_whole_and_exact_values_match_python(spark, batch):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(batch)], "i int, v string")
    got = {r.i: (r.w, r.e) for r in df.select("i", whole_number(F.col("v")).alias("w"),
                                              exact_number(F.col("v")).alias("e")).collect()}
    for i, v in enumerate(batch):
        assert got[i][0] == expected_whole(v), v
        assert got[i][1] == expected_exact(v), v


def test_no_digit_is_rounded_before_it_counts(spark):
    rows = ["0.9999999999999999999", "-7.99999999999999999999", "0.000049999999999999999", "9223372036854775807.9",
            "0.00012345e7", "-12e-1", "1e20", "0e99999999999", "1e-99999999999", "+.5"]
    got = spark.createDataFrame([(x,) for x in rows], "v string").select(
        "v", whole_number(F.col("v")).alias("whole"), exact_number(F.col("v")).alias("exact")).collect()
    assert [r.whole for r in got] == [0, -7, 0, 9223372036854775807, 1234, -1, None, 0, 0, 0]
    assert got[2].exact == Decimal("0.0000")


def test_whole_part_of_short_and_long_plain_numbers(spark):
    expected = {"9" * 18: 10**18 - 1, "9" * 18 + ".99": 10**18 - 1, "-" + "9" * 18: 1 - 10**18, "9223372036854775807.5": 2**63 - 1, "9223372036854775808": None,
                "-0.9": 0, "+7.": 7, "007": 7, "12.5\u2028": None, " 12.5\n": 12, "1.5e1": 15, "1.2.3": None, "": None}
    values = spark.createDataFrame([(v,) for v in expected], "v string")
    assert {r.v: r.whole for r in values.select("v", whole_number(F.col("v")).alias("whole")).collect()} == expected
