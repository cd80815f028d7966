"""Mix sources to target weights, in SQL expressions only.

Every source's documents fall into hashed blocks of about ``BLOCK_WORDS`` words.  A
source's target says how many whole passes over its blocks the mix takes and
how far the last pass goes; that gives an exact quota of blocks.  A splitting
tree then hands the quotas to the output shards: each node divides the blocks
of all its sources between its two halves by a multivariate hypergeometric
draw, as if they had been dealt from one shuffled pile.  Shards take disjoint runs
of a source's permuted blocks and order their rows at random.

All choices come from hashes of a seed, so a rerun makes the same mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlake.llm.texts import SPACE, pack, stored, text_key

BLOCK_WORDS = 200_000
#: Log2 of the ranges in which one pass over a source's blocks is sorted.
RANGE_BITS = 10
#: Weights of the sources in code-point order, NULL last, repeating.
WEIGHTS = (5, 2, 1)


@dataclass(frozen=True)
class MixPlan:
    """``sources``: one row per source with its target; ``draws``: one row per (source, block) with its draws."""

    sources: DataFrame
    draws: DataFrame


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(SPACE.replace("[", "[^") + "+")), F.lit(0)).cast("long")


def measured(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with ``size`` in words and ``spot``, a document's random place in its source."""
    return docs.select("*", word_count().alias("size"), F.xxhash64(F.lit(seed), "doc_id", text_key()).alias("spot"))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most: float = 3.0) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, size)``.

    Targets share the sum of all sizes by weight.  None exceeds ``most`` times its
    source's size; what that cuts off is shared by weight among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # From here on there is one row per source.
    ranked = totals.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    limited = ranked.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    # Sources reach their limit in the order of limit / weight.  `level` is the words per weight
    # left when all earlier sources stand at their limit; the smallest level that holds is the final one.
    everyone = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = limited.withColumn("level", level)
    final = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("rank_by_limit", "level"))).over(everyone)
    return (levels.withColumn("rank_by_limit", F.row_number().over(order)).withColumn("final", final)
            .select("source", "source_size",
                    F.least("limit", F.col("final.level") * F.col("weight")).alias("target")))


def _hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` balls out of ``total`` are among the ``marked`` ones: the quantile at ``uniform``.

    Only counts near the mean are visited.  All others together are less likely than the
    smallest ``uniform``, so the work grows with the root of the number of balls.
    """
    share = marked / F.greatest(total, F.lit(1))
    mean, reach = drawn * share, 12 * F.sqrt(drawn * share * (1 - share)) + 60
    low = F.greatest(F.lit(0).cast("long"), drawn + marked - total, F.floor(mean - reach))
    high = F.least(drawn, marked, F.ceil(mean + reach))
    steps = F.when(high > low, F.sequence(low + 1, high)).otherwise(F.array().cast("array<long>"))

    def weight(logged: Column, k: Column) -> Column:  # log weight of k from that of k - 1
        return logged + F.log((marked - k + 1) * (drawn - k + 1) / (k * (total - marked - drawn + k)))

    def added(a: Column, b: Column) -> Column:  # log(exp(a) + exp(b))
        return F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b)))

    zero = F.lit(0.0)
    whole = F.aggregate(steps, F.struct(zero.alias("w"), zero.alias("s")),
                        lambda acc, k: F.struct(weight(acc["w"], k).alias("w"), added(acc["s"], weight(acc["w"], k)).alias("s")),
                        lambda acc: acc["s"])
    return F.aggregate(
        steps, F.struct(zero.alias("w"), zero.alias("s"), low.alias("k"), (F.log(uniform) + whole).alias("until")),
        lambda acc, k: F.struct(
            weight(acc["w"], k).alias("w"), added(acc["s"], weight(acc["w"], k)).alias("s"),
            F.when(acc["s"] < acc["until"], k).otherwise(acc["k"]).alias("k"), acc["until"].alias("until")),
        lambda acc: acc["k"])


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """``(shard, quotas)`` from one row ``quotas array<long>``: every source's blocks split among ``shards``.

    Shards get equal numbers of blocks, at most one apart, and each quota is handed out exactly.
    """
    everything = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q)
    nodes = quotas.select(F.lit(0).alias("first"), F.lit(shards).alias("shards"), "quotas")
    for _ in range((shards - 1).bit_length()):
        half = F.floor(F.col("shards") / 2).cast("int")
        left_blocks = F.floor(everything * half / F.col("shards")).cast("long")

        def deal(acc, i):
            quota = F.element_at("quotas", i + 1)
            uniform = (F.pmod(F.xxhash64(F.lit(seed), "first", "shards", i), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
            got = _hypergeometric(acc["total"], quota, acc["drawn"], uniform)
            return F.struct((acc["total"] - quota).alias("total"), (acc["drawn"] - got).alias("drawn"),
                            F.concat(acc["left"], F.array(got)).alias("left"))

        start = F.struct(everything.alias("total"), left_blocks.alias("drawn"), F.array().cast("array<long>").alias("left"))
        places = F.when(F.size("quotas") > 0, F.sequence(F.lit(0), F.size("quotas") - 1)).otherwise(F.array().cast("array<int>"))
        dealt = nodes.withColumn("left", F.aggregate(places, start, deal, lambda acc: acc["left"]))
        rest = F.zip_with("quotas", "left", lambda q, x: q - x)
        both = F.array(F.struct("first", half.alias("shards"), F.col("left").alias("quotas")),
                       F.struct((F.col("first") + half).alias("first"), (F.col("shards") - half).alias("shards"),
                                rest.alias("quotas")))
        nodes = dealt.select(F.explode(both).alias("node")).select("node.*").where("shards > 0")
    return nodes.select(F.col("first").alias("shard"), "quotas")


def _in_order(visits: DataFrame) -> DataFrame:
    """``visits`` with ``n``, their number in their source's order of ``pass`` and ``place``, and ``before``, the words of all earlier ones.

    Ranges of places are added up first, so a large source's blocks are sorted in many tasks.
    """
    visits = visits.withColumn("range", F.shiftright("place", 64 - RANGE_BITS))
    earlier = Window.partitionBy("source").orderBy("pass", "range").rowsBetween(Window.unboundedPreceding, -1)
    sums = visits.groupBy("source", "pass", "range").agg(F.sum("words").alias("w"), F.count(F.lit(1)).alias("c"))
    starts = sums.select(F.col("source").alias("_of"), F.col("pass").alias("_pass"), F.col("range").alias("_range"),
                         *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_start") for c in ("w", "c")])
    joined = visits.join(starts, F.col("source").eqNullSafe(F.col("_of")) & (F.col("pass") == F.col("_pass")) & (F.col("range") == F.col("_range")))
    order = Window.partitionBy("source", "pass", "range").orderBy("place", "block")
    end = F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return joined.withColumns({"n": F.col("c_start") + F.row_number().over(order) - 1, "before": F.col("w_start") + end - F.col("words")})


def plan_mix(sizes: DataFrame, weights: tuple = WEIGHTS, most: float = 3.0, shards: int = 16, seed: int = 7) -> MixPlan:
    """Plan the mix of ``sizes(source, size, spot)``, one row per document."""
    blocks = F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.lit(1)).cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = stored(source_targets(sizes, weights, most).select("*", blocks.alias("blocks"), passes.alias("passes")),
                     "mix-targets")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    placed = sizes.join(targets, same(sizes, targets)).select(
        sizes["source"], "size", "spot", "target", "source_size", "passes", F.pmod("spot", "blocks").alias("block"))
    totals = placed.where("size > 0").groupBy("source", "block", "passes", "target", "source_size").agg(F.sum("size").alias("words"))

    # Every pass visits all blocks in an order of its own; the last one ends at the target.
    visits = _in_order(stored(totals, "mix-blocks").withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.col("passes"))))
                       .withColumn("place", F.xxhash64(F.lit(seed), "source", "pass", "block")))
    visits = stored(visits.withColumn("need", F.col("target") - F.col("before")).where("need > 0").select(
        "source", "block", "place", "n", "words", "need", (F.col("need") < F.col("words")).alias("partial")), "mix-visits")

    # Documents of the block in which a target ends: in random order, each one that still fits.
    last = visits.where("partial").select("source", "block", "need")
    inside = (placed.where("size > 0").join(last, same(placed, last) & (placed["block"] == last["block"]))
              .groupBy(placed["source"], "need", "spot").agg(F.sum("size").alias("size")))
    start = F.struct(F.col("need").alias("left"), F.lit(True).alias("open"), F.lit(None).cast("long").alias("upto"),
                     F.array().cast("array<long>").alias("more"))
    fits = lambda acc, d: d["size"] <= acc["left"]
    picked = F.aggregate(F.array_sort("docs"), start, lambda acc, d: F.struct(
        F.when(fits(acc, d), acc["left"] - d["size"]).otherwise(acc["left"]).alias("left"),
        (acc["open"] & fits(acc, d)).alias("open"),
        F.when(acc["open"] & fits(acc, d), d["spot"]).otherwise(acc["upto"]).alias("upto"),
        F.when(~acc["open"] & fits(acc, d), F.concat(acc["more"], F.array(d["spot"]))).otherwise(acc["more"]).alias("more")))
    picks = (inside.groupBy("source", "need").agg(F.collect_list(F.struct("spot", "size")).alias("docs"))
             .select("source", picked.alias("p")).select("source", "p.upto", "p.more"))
    sources = stored(targets.join(picks, same(targets, picks), "left").select(
        targets["source"], "source_size", "target", "blocks", "upto", "more"), "mix-sources")

    # One array entry per source, in the order of `at`.
    counts = visits.groupBy("source").agg(F.count(F.lit(1)).alias("quota"))
    listed = counts.agg(F.array_sort(F.collect_list(F.struct(F.coalesce("source", F.lit("")).alias("name"),
                                                             F.col("source").isNull().alias("unnamed"), "quota"))).alias("all"))
    parts = split_quotas(listed.select(F.transform("all", lambda s: s["quota"]).alias("quotas")), shards, seed)
    runs = (parts.select("shard", F.posexplode("quotas").alias("at", "run"))
            .withColumn("upto", F.sum("run").over(Window.partitionBy("at").orderBy("shard")))
            .groupBy("at").agg(F.array_sort(F.collect_list("upto")).alias("ends")))
    named = listed.select(F.posexplode("all").alias("at", "s")).select(
        "at", F.when(~F.col("s.unnamed"), F.col("s.name")).alias("source"))
    ends = named.join(runs, "at").select("source", "ends")
    shard = F.size(F.filter("ends", lambda e: e <= F.col("n")))
    draws = visits.join(ends, same(visits, ends)).select(visits["source"], "block", F.struct(
        shard.alias("shard"), "place", "partial").alias("draw")).groupBy("source", "block").agg(F.collect_list("draw").alias("draws"))
    return MixPlan(sources, stored(draws, "mix-draws"))


def with_draws(sized: DataFrame, plan: MixPlan) -> DataFrame:
    """``sized(source, size, spot, ...)`` with ``source_size``, ``target`` and ``draws``, one entry per copy in the mix."""
    s, d = plan.sources.withColumnRenamed("source", "_of"), plan.draws.withColumnsRenamed({"source": "_from", "block": "_block"})
    joined = (sized.join(s, F.col("source").eqNullSafe(F.col("_of")))
              .join(d, F.col("source").eqNullSafe(F.col("_from")) & (F.pmod("spot", "blocks") == F.col("_block")), "left"))
    chosen = F.coalesce(F.col("spot") <= F.col("upto"), F.lit(False)) | F.coalesce(F.array_contains("more", F.col("spot")), F.lit(False))
    draws = F.coalesce(F.filter("draws", lambda x: ~x["partial"] | chosen), F.array().cast(dict(plan.draws.dtypes)["draws"]))
    return joined.withColumn("draws", draws).drop("_of", "_from", "_block", "blocks", "upto", "more")


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, most: float = 3.0, shards: int = 16, seed: int = 7) -> DataFrame:
    """The mix: ``docs`` with ``mix_shard`` and ``mix_order``, each document as often as it is drawn, up to ``most`` times.

    Sorting a shard by ``mix_order`` gives its shuffled order.  Words of a source come
    as near to its target as whole documents allow.  Texts without words
    (NULL, empty) follow their block and count nothing; a source without any words is not in
    the mix.  Repeated rows are drawn together.  An empty table gives an empty mix.
    """
    sized = measured(pack(docs, "doc_id", "source", "text"), seed)
    plan = plan_mix(stored(sized.select("source", "size", "spot"), "mix-sizes"), weights, most, shards, seed)
    drawn = with_draws(sized, plan).withColumn("draw", F.explode("draws"))
    columns = [F.col(c) if c in ("doc_id", "source", "text") else F.col(f"_row.`{c}`") for c in docs.columns]
    return drawn.select(*columns, F.col("draw.shard").alias("mix_shard"),
                        F.xxhash64("draw.place", "spot").alias("mix_order"))
