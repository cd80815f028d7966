"""Reporting queries over the built ``main`` and fact tables.

All take DataFrames and return lazy DataFrames.  Dataset and statement filters
are plain column predicates, so on stored tables partitioned by ``dataset`` and
``statement`` they prune partitions at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlake.operators.warehouse import statement_view
from ledgerlake.options import STATEMENTS
from ledgerlake.schemas import MAIN_COLUMNS

# Display names accepted for statement types, besides the table names themselves.
DISPLAY_NAMES = {"Balance Sheet": "bs", "Cash Flow": "cf"}
TABLE_TYPES = ("main",) + STATEMENTS
FIRST_YEAR, LAST_YEAR = 2009, 2024


class ReportError(ValueError):
    """A reporting request that cannot be answered: bad parameters or an ambiguous company."""


def dataset_name(year: int, quarter: int, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> str:
    if not isinstance(year, int) or not first_year <= year <= last_year:
        raise ReportError(f"fiscal year must be {first_year}-{last_year}, not {year!r}")
    if not isinstance(quarter, int) or not 1 <= quarter <= 4:
        raise ReportError(f"quarter must be 1-4, not {quarter!r}")
    return f"{year}q{quarter}"


def statement_type(name: str, allowed: tuple = TABLE_TYPES) -> str:
    resolved = DISPLAY_NAMES.get(name, name)
    if resolved not in allowed:
        raise ReportError(f"unknown statement type {name!r}; use one of {list(allowed)} or {list(DISPLAY_NAMES)}")
    return resolved


def name_matches(name: Column, fragment: Column) -> Column:
    """SQL LIKE '%' + fragment + '%': case-sensitive, '%' and '_' are wildcards, no escape.

    Spark's LIKE treats a backslash as an escape, so backslashes in the
    fragment are doubled to keep them literal.
    """
    literal = F.replace(fragment, F.lit("\\"), F.lit("\\\\"))
    return F.like(name, F.concat(F.lit("%"), literal, F.lit("%")))


def fetch_statement(main: DataFrame, facts: DataFrame, year: int, quarter: int, statement: str,
                    first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """One dataset's whole ``main``, ``bs``, ``cf`` or ``ic`` table; years outside the bounds fail."""
    dataset = dataset_name(year, quarter, first_year, last_year)
    kind = statement_type(statement)
    if kind == "main":
        return main.where(F.col("dataset") == dataset).select(*MAIN_COLUMNS)
    view = statement_view(facts.where((F.col("dataset") == dataset) & (F.col("statement") == kind)), kind)
    return view.drop("adsh")


def search_company(main: DataFrame, dataset: str, fragment: str | None) -> DataFrame:
    """Filings of ``dataset`` whose company name matches the fragment."""
    if fragment is None:
        return main.limit(0).select(*MAIN_COLUMNS)
    return (main.where((F.col("dataset") == dataset) & name_matches(F.col("name"), F.lit(fragment)))
            .select(*MAIN_COLUMNS))


def _single_filing(main: DataFrame, dataset: str, fragment: str) -> Column:
    """Scalar subquery: the one matching filing's ``adsh``; more than one match fails at run time.

    ``main`` needs only ``dataset``, ``adsh`` and ``name``, so filing headers serve as well.
    """
    matched = main.where((F.col("dataset") == dataset) & name_matches(F.col("name"), F.lit(fragment)))
    return matched.select("adsh").scalar()


def company_facts(main: DataFrame, facts: DataFrame, dataset: str, fragment: str, statement: str) -> DataFrame:
    """All items of one statement for the single filing matching ``fragment``.

    No match gives no rows; several matching filings raise an error when run.
    """
    kind = statement_type(statement, STATEMENTS)
    picked = facts.where((F.col("dataset") == dataset) & (F.col("statement") == kind))
    picked = picked.where(F.col("adsh") == _single_filing(main, dataset, fragment))
    return statement_view(picked, kind).drop("adsh")


def company_concept_totals(main: DataFrame, facts: DataFrame, year: int, quarter: int, fragment: str,
                           statement: str, unit: str | None = None, value_col: str = "value",
                           match: str = "one") -> DataFrame:
    """Total of one company's statement items per concept for one quarterly dataset.

    Units and dates are mixed as the original report does; ``unit`` narrows
    the total to one unit.  ``facts`` needs ``dataset``, ``adsh``,
    ``statement``, ``concept`` and the value column, so line items serve too.
    Decimal values (exact conversion) are totalled as decimal(38,4), others as double.
    ``match="one"`` fails when several filings match; ``match="all"`` totals them together.
    """
    dataset = dataset_name(year, quarter)
    kind = statement_type(statement, STATEMENTS)
    picked = facts.where((F.col("dataset") == dataset) & (F.col("statement") == kind))
    if unit is not None:
        picked = picked.where(F.col("unit") == unit)
    if match == "one":
        picked = picked.where(F.col("adsh") == _single_filing(main, dataset, fragment))
    elif match == "all":
        matched = main.where((F.col("dataset") == dataset) & name_matches(F.col("name"), F.lit(fragment)))
        picked = picked.join(matched.select("dataset", "adsh"), ["dataset", "adsh"], "left_semi")
    else:
        raise ReportError(f"match must be 'one' or 'all', not {match!r}")
    exact = dict(facts.dtypes)[value_col].startswith("decimal")
    total = F.sum(value_col).cast("decimal(38,4)") if exact else F.sum(F.col(value_col).cast("double"))
    return picked.groupBy("concept").agg(total.alias("total_value"))


def sum_by_concept(facts: DataFrame) -> DataFrame:
    """Total and count of item values per dataset, statement and concept."""
    return facts.groupBy("dataset", "statement", "concept").agg(
        F.sum(F.col("value").cast("double")).alias("total_value"), F.count(F.lit(1)).alias("item_count"))


def company_totals_all_datasets(main: DataFrame, facts: DataFrame, fragment: str, statement: str) -> DataFrame:
    """One company's concept totals for a statement in every dataset; all matches count."""
    kind = statement_type(statement, STATEMENTS)
    matched = main.where(name_matches(F.col("name"), F.lit(fragment))).select("dataset", "adsh")
    picked = facts.where(F.col("statement") == kind).join(matched, ["dataset", "adsh"], "left_semi")
    return picked.groupBy("dataset", "concept").agg(
        F.sum(F.col("value").cast("double")).alias("total_value"), F.countDistinct("adsh").alias("filings"))


def mixed_unit_concepts(facts: DataFrame) -> DataFrame:
    """Concepts whose items carry more than one unit in a dataset and statement.

    Concept totals add values across units (and dates); these are the totals
    where that mixes, for example, USD with shares.  ``units`` lists the
    distinct units (NULL left out), ``null_units`` counts items without one.
    """
    grouped = facts.groupBy("dataset", "statement", "concept").agg(
        F.array_sort(F.collect_set("unit")).alias("units"),
        F.count_if(F.col("unit").isNull()).alias("null_units"),
        F.count(F.lit(1)).alias("item_count"))
    mixed = (F.size("units") + F.when(F.col("null_units") > 0, 1).otherwise(0)) > 1
    return grouped.where(mixed).select("dataset", "statement", "concept", "units", "null_units", "item_count")


def preview(main: DataFrame, dataset: str, n: int = 5) -> DataFrame:
    """The first ``n`` filing headers of a dataset by ``main_id``."""
    return main.where(F.col("dataset") == dataset).orderBy("main_id").limit(n).select(*MAIN_COLUMNS)


def json_records(table: DataFrame, key_cols: list[str]) -> DataFrame:
    """``key_cols`` plus ``record``: each row as one JSON object, NULLs written as null."""
    record = F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
    return table.select(*key_cols, record.alias("record"))


def _pieces(run: Column) -> Column:
    """All pieces of three characters of a text; a shorter text is one piece, also the empty one."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(run) - 2, F.lit(1))), lambda i: F.substring(run, i, F.lit(3)))


def match_names(fragments: DataFrame, names: DataFrame) -> DataFrame:
    """Rows of ``names(dataset, name, ...)`` with each ``company`` of ``fragments(dataset, company)`` that matches the name.

    The rule is that of :func:`name_matches`.  A name must hold every piece of a
    fragment's text between wildcards, so each fragment is compared only with the
    names that hold its rarest piece.  A fragment of wildcards alone has the empty piece, which every name holds.
    """
    fragments = fragments.where("company IS NOT NULL").select("dataset", "company").distinct()
    asked = fragments.select("dataset", "company", F.explode(
        F.array_distinct(F.flatten(F.transform(F.split("company", "[%_]"), _pieces)))).alias("piece"))
    name = F.col("name")
    starts = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
    held = F.array_distinct(F.flatten(F.transform(starts, lambda i: F.transform(
        F.sequence(F.lit(0), F.lit(3)), lambda n: F.substring(name, i, n)))))
    index = (names.where(name.isNotNull()).select("*", F.explode(held).alias("piece"))
             .join(asked.select("dataset", "piece").distinct(), ["dataset", "piece"], "left_semi"))
    holders = index.groupBy("dataset", "piece").agg(F.count(F.lit(1)).alias("holders"))
    rarest = (asked.join(holders, ["dataset", "piece"], "left").groupBy("dataset", "company")
              .agg(F.min(F.struct(F.coalesce("holders", F.lit(0)).alias("holders"), "piece")).alias("rarest"))
              .where("rarest.holders > 0").select("dataset", "company", "rarest.piece"))
    return rarest.join(index, ["dataset", "piece"]).where(name_matches(name, F.col("company"))).drop("piece")


def resolve_requests(requests: DataFrame, main: DataFrame) -> DataFrame:
    """Each request with its ``dataset``, ``kind`` of statement, the ``adsh`` it asks for and a ``status``.

    ``status`` says why no single filing was found (``invalid``, ``no_match`` or
    ``ambiguous``); it is NULL where one was.
    """
    raw_type = F.col("statement_type")
    lowered = F.lower(F.trim(raw_type))
    kind = (F.when(lowered.isin(*STATEMENTS), lowered)
            .when(raw_type == "Balance Sheet", "bs").when(raw_type == "Cash Flow", "cf"))
    valid = (F.col("fiscal_year").between(FIRST_YEAR, LAST_YEAR) & F.col("quarter").between(1, 4)
             & F.col("company").isNotNull() & kind.isNotNull())
    req = requests.select(
        "request_id", "company", kind.alias("kind"),
        F.concat(F.col("fiscal_year").cast("string"), F.lit("q"), F.col("quarter").cast("string")).alias("dataset"),
        F.coalesce(valid, F.lit(False)).alias("valid"))

    names = main.groupBy("dataset", "name").agg(F.count(F.lit(1)).alias("n"), F.min("adsh").alias("adsh"))
    matches = match_names(req.where("valid"), names).groupBy("dataset", "company").agg(
        F.sum("n").alias("filings"), F.min("adsh").alias("adsh"))

    resolved = req.join(matches, ["dataset", "company"], "left")
    status = (F.when(~F.col("valid"), "invalid")
              .when(F.col("filings").isNull(), "no_match")
              .when(F.col("filings") > 1, "ambiguous"))
    return resolved.withColumn("status", status)


def answer_report_requests(requests: DataFrame, main: DataFrame, facts: DataFrame) -> DataFrame:
    """Answer every logged company question in one job.

    status per request: ``invalid`` (bad year, quarter, company or statement
    type), ``no_match``, ``ambiguous`` (several filings), ``empty`` (the filing
    has no items of that statement) or ``ok`` with one row per concept.

    Companies are found over pieces of their names (:func:`match_names`), and
    items are totalled only for the requested filings.
    """
    resolved = resolve_requests(requests, main)
    wanted = resolved.where(F.col("status").isNull()).select("dataset", "adsh", F.col("kind").alias("statement"))
    picked = facts.join(wanted.distinct(), ["dataset", "adsh", "statement"], "left_semi")
    totals = picked.groupBy("dataset", "adsh", "statement", "concept").agg(
        F.sum(F.col("value").cast("double")).alias("total_value"))

    answered = resolved.where(F.col("status").isNull()).join(
        totals.withColumnRenamed("statement", "kind"), ["dataset", "adsh", "kind"], "left")
    answered = answered.select("request_id", F.when(F.col("concept").isNull(), "empty").otherwise("ok").alias("status"),
                               "concept", "total_value")
    refused = resolved.where(F.col("status").isNotNull()).select(
        "request_id", "status", F.lit(None).cast("string").alias("concept"),
        F.lit(None).cast("double").alias("total_value"))
    return answered.unionByName(refused)


def denormalized_facts(facts: DataFrame, main: DataFrame, first_lines: DataFrame) -> DataFrame:
    """Statement items with company, ticker, filing date and fiscal year.

    The two lookups (``main`` and the counted submissions line) are one row per
    filing, so they are joined to each other first and the fact table is
    joined once; items are neither dropped nor repeated.
    """
    filed = first_lines.select("dataset", "adsh", "cik",
                               F.when(F.col("filed").rlike("^[0-9]{8}$"),
                                      F.try_to_date("filed", "yyyyMMdd")).alias("filed"))
    head = (main.select("dataset", "main_id", "adsh", "symbol", "name", "secyear", "secquarter")
            .join(filed, ["dataset", "adsh"], "left"))
    wide = facts.drop("adsh").join(head, ["dataset", "main_id"], "inner")
    return wide.select("dataset", "statement", "item_id", "main_id", "adsh", "cik", "symbol", "name", "filed",
                       "secyear", "secquarter", "concept", "unit", "value")
