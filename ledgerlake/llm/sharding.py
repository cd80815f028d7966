"""Sharding: spread documents over a fixed number of shards with near-equal bytes, copies kept together.

Longest-processing-time scheduling: groups of equal texts, largest first, go to
the least-loaded shard through a heap.  Only groups that weigh on a shard's
balance are scheduled one by one; the many small ones are first put into hashed
bundles.  So the heap handles a number of items that depends on the number of
shards and not on the data, and every group still lands in one shard whole.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.texts import stored, text_key
from ledgerlake.operators.sequence import dense_sequence

#: Scheduled bundles, and at most as many large groups, per shard.
ITEMS_PER_SHARD = 512


def schedule(sizes: list[tuple], shards: int) -> list[tuple]:
    """``(item, shard)`` for ``(item, size)``: each item, largest first, goes to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed.append((*item, shard))
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = 16, carry: list[str] | None = None, seed: int | None = None) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of the text plus 1), ``shard`` (from 0) and ``slot``.

    ``slot`` numbers a shard's rows without gaps from 0, by ``doc_id``, or shuffled if
    a ``seed`` is given, so that copies and neighbours lie apart.  Rows of equal text share a shard; NULL counts as the empty text.  The bytes of shards
    differ by little more than a bundle, unless one group outweighs a shard.
    Repeated rows and NULL ids keep their own slots.  Columns of ``docs`` with
    these three names are replaced.  ``carry`` names the columns of ``docs`` to
    return, all by default; without ``text`` no text is moved.
    """
    docs = docs.drop("size", "shard", "slot")
    carry = docs.columns if carry is None else carry
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    bundles = shards * ITEMS_PER_SHARD
    keyed = docs.select(text_key().alias("key"), size.alias("size"))
    groups = stored(keyed.groupBy("key").agg(F.sum("size").alias("size")), "text-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    # At most `bundles` groups are this large, and there are as many bundles of the others.
    large = F.col("size") * bundles > F.lit(total)
    item = F.struct(large.alias("alone"), F.when(large, F.col("key")).otherwise(
        F.pmod("key", F.lit(bundles))).alias("item"))
    items = groups.groupBy(item.alias("i")).agg(F.sum("size").alias("size")).select("i.alone", "i.item", "size")
    placed = schedule([((r["alone"], r["item"]), r["size"]) for r in items.collect()], shards)
    places = docs.sparkSession.createDataFrame(placed, "alone boolean, item long, shard int")
    alone = places.where("alone").select(F.col("item").alias("key"), F.col("shard").alias("own_shard"))
    shared = places.where("NOT alone").select(F.col("item").alias("bundle"), F.col("shard").alias("bundle_shard"))

    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("_row"), "doc_id",
                         text_key().alias("key"), size.alias("size"))
    sharded = (packed.join(F.broadcast(alone), "key", "left")
               .withColumn("bundle", F.pmod("key", F.lit(bundles)))
               .join(F.broadcast(shared), "bundle", "left")
               .select("_row", "doc_id", "key", "size", F.coalesce("own_shard", "bundle_shard").alias("shard")))
    order = ["doc_id", "key"] if seed is None else ["_order"]
    numbered = dense_sequence(sharded if seed is None else sharded.withColumn("_order", F.rand(seed)), ["shard"], order, name="slot")
    return numbered.select("_row.*", "size", "shard", (F.col("slot") - 1).alias("slot"))
