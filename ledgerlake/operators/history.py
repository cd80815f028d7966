"""Reported figures compared across filings, quarters and companies.

All functions take the typed fact table of :func:`ledgerlake.plans.audit.staging_tables`
(dates, integers and exact values) and count figures of the whole company only,
not of its segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.functions.numbers import integer_text, strip_blanks

FIGURE_KEY = ["cik", "tag", "uom", "ddate", "qtrs"]


def reported_values(facts: DataFrame, submissions: DataFrame) -> DataFrame:
    """Each filing's value of every figure, from its first line for it, with ``cik``, ``dataset``, ``adsh`` and ``filing``.

    ``filing`` numbers a company's filings by acceptance time, dataset and ``adsh``.
    """
    order = Window.partitionBy("cik").orderBy("accepted", "dataset", "adsh")
    filings = (submissions.groupBy("dataset", "adsh").agg(F.min(F.struct("line_no", "cik", "accepted")).alias("s"))
               .select("dataset", "adsh", "s.cik", "s.accepted").withColumn("filing", F.row_number().over(order)).drop("accepted"))
    # Joining first spreads the facts by filing, so that the grouping needs no further shuffle.
    return (facts.where("coreg IS NULL AND ddate IS NOT NULL AND qtrs IS NOT NULL AND value IS NOT NULL")
            .join(filings, ["dataset", "adsh"])
            .groupBy("dataset", "adsh", "cik", "filing", "tag", "uom", "ddate", "qtrs").agg(F.min_by("value", "line_no").alias("value")))


def figure_histories(facts: DataFrame, submissions: DataFrame) -> DataFrame:
    """First and latest value of each figure, with the numbers of its ``first_filing`` and ``last_filing`` within the company."""
    # Grouping before the shuffle would hardly merge rows, since a filing has a figure once, but widen them.
    # All concepts of a date stay together, so comparing them needs no further shuffle.
    return (reported_values(facts, submissions).drop("dataset", "adsh").repartition("cik", "uom", "ddate", "qtrs").groupBy(*FIGURE_KEY)
            .agg(F.min_by("value", "filing").alias("first_value"), F.max_by("value", "filing").alias("latest_value"),
                 F.min("filing").alias("first_filing"), F.max("filing").alias("last_filing")))


def restatement_history(facts: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per company, concept, unit, date and duration: first and latest value, and how often it changed.

    A filing counts once, with its first line for the figure; filings follow each
    other by acceptance time.  ``changes`` counts filings that report another
    value than the filing before.  Filings that a conversion rejects count too.
    """
    # The grouping below needs no further shuffle: the window has spread the rows by the same key.
    before = F.lag("value").over(Window.partitionBy(*FIGURE_KEY).orderBy("filing"))
    return (reported_values(facts, submissions).withColumn("before", before).groupBy(*FIGURE_KEY)
            .agg(F.min_by("value", "filing").alias("first_value"), F.max_by("value", "filing").alias("latest_value"),
                 F.max_by("adsh", "filing").alias("latest_adsh"), F.count(F.lit(1)).alias("filings"),
                 F.count_if(F.col("before") != F.col("value")).alias("changes")))


def standalone_quarters(history: DataFrame) -> DataFrame:
    """Single-quarter amounts of money; ``derived`` ones are differences of two cumulative amounts.

    A reported quarter is taken as it is.  Otherwise the amount over N quarters
    less the amount over N - 1 quarters up to three months earlier gives the last
    quarter, for the smallest N of 2, 3 and 4 that has both; such dates are month ends.
    """
    month_end = F.col("ddate") == F.last_day("ddate")
    # Every amount goes to the quarters it helps to tell: its own, and as the part to take off, the next one.
    own = F.when((F.col("qtrs") == 1) | month_end & F.col("qtrs").between(2, 4),
                 F.struct("ddate", F.col("qtrs").alias("n"), F.lit(False).alias("less")))
    following = F.when(month_end & F.col("qtrs").between(1, 3),
                       F.struct(F.last_day(F.add_months("ddate", 3)).alias("ddate"), (F.col("qtrs") + 1).alias("n"),
                                F.lit(True).alias("less")))
    money = history.where(F.col("uom").rlike("^[A-Za-z]{3}$") & F.col("qtrs").between(1, 4))
    uses = money.select("cik", "tag", "uom", F.col("latest_value").alias("amount"),
                        F.explode(F.array_compact(F.array(own, following))).alias("use"))
    amount = lambda n, less: F.max(F.when((F.col("use.n") == n) & (F.col("use.less") == less), F.col("amount")))
    known = uses.groupBy("cik", "tag", "uom", F.col("use.ddate").alias("ddate")).agg(
        amount(1, False).alias("reported"),
        F.coalesce(*[amount(n, False) - amount(n, True) for n in (2, 3, 4)]).alias("difference"))
    value = F.coalesce(F.col("reported").cast("decimal(29,4)"), "difference")
    return (known.select("cik", "tag", "uom", "ddate", value.alias("value"), F.col("reported").isNull().alias("derived"))
            .where("value IS NOT NULL"))


def industry_benchmarks(history: DataFrame, submissions: DataFrame) -> DataFrame:
    """Quartiles of each concept among an industry's companies, per unit, duration and calendar year.

    The first two digits of a company's latest ``sic`` code are its industry.  A
    company counts once a year, with its latest figure.
    """
    companies = (submissions.groupBy("cik").agg(F.max(F.struct("accepted", "line_no", "sic"))["sic"].alias("sic"))
                 .where("length(sic) >= 2").select("cik", F.substring("sic", 1, 2).alias("industry")))
    figures = (history.groupBy("cik", "tag", "uom", "qtrs", F.year("ddate").alias("year"))
               .agg(F.max_by("latest_value", "ddate").cast("double").alias("figure")))
    spread = (figures.join(companies, "cik").groupBy("industry", "tag", "uom", "qtrs", "year")
              .agg(F.count(F.lit(1)).alias("companies"), F.percentile("figure", F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias("q")))
    return spread.select("industry", "tag", "uom", "qtrs", "year", "companies",
                         *[F.col("q")[i].alias(name) for i, name in enumerate(("p25", "median", "p75"))])


def statements_as_filed(presentations: DataFrame, facts: DataFrame) -> DataFrame:
    """Every presentation line with its place, label and figures; headings have one row without a figure.

    Lines marked as negating show their figures with the sign reversed.  A
    concept on several lines shows its figures on each.
    """
    concept = ["dataset", "adsh", "tag", "version"]
    figures = (facts.where("coreg IS NULL AND value IS NOT NULL").groupBy(*concept, "ddate", "qtrs", "uom")
               .agg(F.min_by("value", "line_no").alias("value")))
    shown = F.when(F.col("negating") == "1", -F.col("value")).otherwise(F.col("value"))
    return presentations.join(figures, concept, "left").select(
        "line_no", "dataset", "adsh", strip_blanks(F.col("stmt")).alias("statement"), integer_text(F.col("report")).alias("report"),
        integer_text(F.col("line")).alias("line"), "tag", F.col("plabel").alias("label"), "ddate", "qtrs", "uom",
        shown.cast("decimal(28,4)").alias("value"))
