"""What companies' reported figures show over time: growth, moved concepts, wrong scales, missing quarters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlake.functions.dates import parse_compact_date_exact
from ledgerlake.operators.history import FIGURE_KEY
from ledgerlake.session import cut_lineage, stored

#: Forms that report a quarter or a year, and their amendments.
PERIODIC_FORMS = ("10-Q", "10-K", "10-Q/A", "10-K/A")
#: A figure this many times above or below its series' median was probably reported in another scale.
SCALE_STEP = 1000


def quarterly_growth(quarters: DataFrame) -> DataFrame:
    """Each row of ``standalone_quarters`` beside the same quarter a year earlier, with the last four quarters' total.

    Quarters are found by calendar month, so only month ends have neighbours.  A
    missing quarter leaves the columns that need it NULL; growth from 0 is NULL too.
    """
    month_end = F.col("ddate") == F.last_day("ddate")
    months = Window.partitionBy("cik", "tag", "uom").orderBy("month")

    def earlier(n: int) -> Column:
        there = F.max(F.when(F.col("month_end"), F.col("value"))).over(months.rangeBetween(-n, -n))
        return F.when(F.col("month_end"), there)

    placed = (quarters.withColumn("month", F.year("ddate") * 12 + F.month("ddate")).withColumn("month_end", month_end)
              .withColumns({f"back_{n}": earlier(n) for n in (3, 6, 9, 12)}))
    year_earlier = F.col("back_12")
    growth = F.when(year_earlier != 0, (F.col("value") - year_earlier).cast("double") / F.abs(year_earlier).cast("double"))
    trailing = F.col("value") + F.col("back_3") + F.col("back_6") + F.col("back_9")
    return placed.select("cik", "tag", "uom", "ddate", "value", year_earlier.alias("year_earlier"), growth.alias("growth"),
                         trailing.cast("decimal(31,4)").alias("trailing_year"))


def misscaled_figures(history: DataFrame) -> DataFrame:
    """Figures a thousand times above or below the median of their series, such as thousands given as units.

    A series holds one company's figures of a concept, unit and duration over all
    dates, zeros left out; one of fewer than three figures is not judged.  The
    limits are compared as exact decimals.
    """
    series = Window.partitionBy("cik", "tag", "uom", "qtrs")
    size = F.abs("latest_value")
    ranked = history.where("latest_value <> 0").withColumns({
        "size": size, "n": F.count(F.lit(1)).over(series), "place": F.row_number().over(series.orderBy(size, "ddate"))})
    # Lower and upper middle are the same row in a series of odd length.
    lower = F.max(F.when(F.col("place") == F.floor((F.col("n") + 1) / 2), F.col("size"))).over(series)
    upper = F.max(F.when(F.col("place") == F.floor(F.col("n") / 2) + 1, F.col("size"))).over(series)
    judged = ranked.withColumn("double_median", lower + upper).where("n >= 3")
    step, twice = F.lit(SCALE_STEP).cast("decimal(4,0)"), F.col("size") + F.col("size")
    off = (twice >= F.col("double_median") * step) | (twice * step <= F.col("double_median"))
    typical = F.col("double_median").cast("double") / 2
    return judged.where(off).select(*FIGURE_KEY, F.col("latest_value").alias("value"), "latest_adsh", typical.alias("typical"),
                                    (F.col("size").cast("double") / typical).alias("ratio"))


def concept_successors(figures: DataFrame) -> DataFrame:
    """Concepts a company gave up, each with the concept that took over its figures and the one in use today.

    ``figures`` comes from :func:`ledgerlake.operators.history.figure_histories`.  A
    concept succeeds another where it first reports the same value for the same unit, date and
    duration after the company's last filing with the old concept.  The successor with the most such
    figures wins, then the smallest name.
    """
    # A figure ends with its latest value and starts with its first one; mostly both are the same.
    def use(amount: str, end: Column, start: Column) -> Column:
        return F.struct(F.col(amount).alias("amount"), end.cast("int").alias("end"), start.cast("int").alias("start"))

    last, first, never = F.col("last_filing"), F.col("first_filing"), F.lit(None)
    uses = F.when(F.col("first_value") == F.col("latest_value"), F.array(use("first_value", last, first))).otherwise(
        F.array(use("latest_value", last, never), use("first_value", never, first)))
    same = ["cik", "uom", "ddate", "qtrs", "amount"]
    amounts = Window.partitionBy(*same)
    # Few amounts start again after they ended; of all others only the concept's use is stored.
    again = (F.col("amount") != 0) & (F.min("end").over(amounts) < F.max("start").over(amounts))
    used = stored(figures.select("cik", "tag", "uom", "ddate", "qtrs", F.inline(uses)).withColumn("again", again)
                  .select("cik", "tag", "end", F.when(F.col("again"), F.struct(*same[1:], "start")).alias("figure")), "figures")
    given_up = used.groupBy("cik", F.col("tag").alias("old_tag")).agg(F.max("end").alias("last_use"))
    paired = used.where("figure IS NOT NULL").select("cik", "tag", "end", "figure.*")
    old = paired.where("end IS NOT NULL").withColumnRenamed("tag", "old_tag").drop("start").join(given_up, ["cik", "old_tag"])
    new = paired.where("start IS NOT NULL").withColumnRenamed("tag", "new_tag").drop("end")
    moved = old.join(new, same).where("start > last_use")
    counted = moved.groupBy("cik", "old_tag", "new_tag").agg(F.count(F.lit(1)).alias("matches"))
    best = F.min(F.struct((-F.col("matches")).alias("order"), "new_tag")).alias("b")
    links = counted.groupBy("cik", "old_tag").agg(best).select(
        "cik", "old_tag", "b.new_tag", (-F.col("b.order")).alias("matches"), F.col("b.new_tag").alias("current_tag"))
    return _follow(cut_lineage(links))


def _follow(links: DataFrame) -> DataFrame:
    """``links`` with ``current_tag`` at the end of each chain; every round doubles the steps taken.

    A successor is always used later than what it replaces, so chains end.
    """
    while True:
        ahead = links.select("cik", F.col("old_tag").alias("current_tag"), F.col("current_tag").alias("next"))
        joined = links.join(ahead, ["cik", "current_tag"], "left")
        if joined.where("next IS NOT NULL").isEmpty():
            return links
        links = cut_lineage(joined.select("cik", "old_tag", "new_tag", "matches",
                                          F.coalesce("next", "current_tag").alias("current_tag")))


def reporting_gaps(submissions: DataFrame) -> DataFrame:
    """Runs of calendar quarters without a quarterly or annual report, between quarters that have one.

    A report covers the quarter of its ``period``, whether or not a conversion accepts the filing.
    """
    period = parse_compact_date_exact(F.substring("period", 1, 8))
    covered = (submissions.where(F.col("form").isin(*PERIODIC_FORMS))
               .select("cik", (F.year(period) * 4 + F.quarter(period) - 1).alias("quarter")).where("quarter IS NOT NULL").distinct())
    before = F.lag("quarter").over(Window.partitionBy("cik").orderBy("quarter"))
    name = lambda q: F.format_string("%04dq%d", F.floor(q / 4), q % 4 + 1)
    return (covered.withColumn("before", before).where("quarter - before > 1")
            .select("cik", name(F.col("before") + 1).alias("first_missing"), name(F.col("quarter") - 1).alias("last_missing"),
                    (F.col("quarter") - F.col("before") - 1).cast("long").alias("quarters")))
