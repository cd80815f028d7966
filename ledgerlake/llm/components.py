"""Connected components of a graph given as an edge table, by alternating star contractions.

Each round links every node to the smallest node near it, first among its
larger and then among its smaller neighbours.  The number of rounds grows with
the logarithm of the longest chain, and no round gathers a node's neighbours in
one row: minima are aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.texts import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; ``component`` is its smallest node.

    Self links and repeated links are harmless; an empty table gives no rows.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
        links = stored(small, "links")
        before, state = state, _state(links)
        if before == state:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    """A fingerprint of the edge set, equal between rounds once nothing changes."""
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first()
    return tuple(row)
