"""A small made-up quarterly drop covering every rejection reason and lookup rule.

All rows are invented for the tests.  Line order is ``line_no``.
"""

from ledgerlake.sources.tables import RawTables

SUB = [
    # adsh, cik, name, countryma, cityma, period, fy, fp
    ("f1", 1, "ACME CORP", "US", "BOSTON", "20161130", "2016", "Q3"),
    ("f2", 2, "BETA CORP", None, None, "20160229", None, " fy"),
    ("f3", 3, "GAMMA INC", "CA", "TORONTO", "20160630.0", "2016.0", "H1"),
    ("f4", 9, "BAD DATE LLC", "US", "AUSTIN", "20160230", "2016", "M9"),
    ("f5", 1, "BAD PERIOD LLC", "US", "AUSTIN", "20160930", "2016", "M9"),
    ("f6", 9, "UNLISTED LLC", "US", "AUSTIN", "20160930", "2016", "Q3"),
    ("f1", 1, "ACME CORP REPEATED", "US", "BOSTON", "20161130", "2016", "Q3"),
]
TICKERS = [("acme", 1), ("aaa", 1), ("beta pr", 2), ("gam", 3)]
NUM = [
    ("f1", "Assets", "USD", "100.9"), ("f1", "Assets", "USD", "50.9"), ("f1", "Assets", "USD", "abc"),
    ("f1", "Capex", "USD", "-12.9"), ("f1", "Cash", "USD", "7"), ("f1", "Debt", "USD", "8"),
    ("f1", "Revenue", "USD", "30"), ("f1", "Other", "USD", "0.75"), ("f1", "Orphan", "USD", "5"),
    ("f2", "Assets", "EUR", "1e3"), ("f6", "Assets", "USD", "9"),
]
PRE = [
    ("f1", "Assets", "BS", 'Total "assets"'), ("f1", "Capex", "CF", "Equipment"), ("f1", "Cash", "BS", "Cash"),
    ("f1", "Cash", "EQ", "Closing cash"), ("f1", "Debt", "BS", "Debt"), ("f1", "Debt", "BS", "Debt again"),
    ("f1", "Revenue", "IS", "Sales"), ("f1", "Other", "IC", "Other income"), ("f2", "Assets", "BS", "Assets"),
    ("f6", "Assets", "BS", "Assets"),
]
TAG = [
    ("Assets", "Everything the company owns or controls on the reporting date"),
    ("Capex", "Cash paid"), ("Capex", "Cash paid out"),
]
DATASET = "2016q4"


def raw_tables(spark, dataset: str = DATASET, copies: int = 1) -> RawTables:
    """The golden drop as raw tables; ``copies`` > 1 repeats it under datasets d0, d1, ..."""
    datasets = [dataset] if copies == 1 else [f"d{i}" for i in range(copies)]

    def rows(data, width):
        out = []
        for d in datasets:
            for i, r in enumerate(data):
                out.append((len(out) + 1, d) + tuple(r) + (None,) * (width - len(r)))
        return out

    sub = spark.createDataFrame(
        [(n, d, a, c, nm, None, None, cm, ci, "10-Q", p, fy, fp, "20170101", "2017-01-01 00:00:00.0")
         for n, d, a, c, nm, cm, ci, p, fy, fp in rows(SUB, 8)],
        "line_no bigint, dataset string, adsh string, cik bigint, name string, sic string, countryba string, "
        "countryma string, cityma string, form string, period string, fy string, fp string, filed string, "
        "accepted string")
    num = spark.createDataFrame(
        [(n, d, a, t, "v", None, "20161231", "0", u, v, None) for n, d, a, t, u, v in rows(NUM, 4)],
        "line_no bigint, dataset string, adsh string, tag string, version string, coreg string, ddate string, "
        "qtrs string, uom string, value string, footnote string")
    pre = spark.createDataFrame(
        [(n, d, a, "1", "1", s, "0", t, "v", p, "0") for n, d, a, t, s, p in rows(PRE, 4)],
        "line_no bigint, dataset string, adsh string, report string, line string, stmt string, inpth string, "
        "tag string, version string, plabel string, negating string")
    tag = spark.createDataFrame(
        [(n, d, t, "v", "0", "0", "monetary", "D", t, doc) for n, d, t, doc in rows(TAG, 2)],
        "line_no bigint, dataset string, tag string, version string, custom string, abstract string, "
        "datatype string, crdr string, tlabel string, doc string")
    tickers = spark.createDataFrame([(i + 1, s, c) for i, (s, c) in enumerate(TICKERS)],
                                    "line_no bigint, symbol string, cik bigint")
    return RawTables(sub, num, pre, tag, tickers)
