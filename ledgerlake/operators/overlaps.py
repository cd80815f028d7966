"""Sets compared by their common elements, all pairs of a group, in tiles of bounded size.

Where nearly all sets share some frequent element, no choice of elements keeps pairs apart.  So pairs
are not made as rows: a task counts, for one set after the other, in which sets of its tile each element occurs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, functions as F

#: Rows of either side that a tile holds on average.
BLOCK = 10_000


def compare_tiles(left: DataFrame, right: DataFrame, group: list[str], compare: Callable, schema: str) -> DataFrame:
    """``compare(left rows, right rows)`` as pandas frames, where each pair of rows of a group meets in exactly one call."""
    blocks = lambda df, name: df.groupBy(*group).agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK), F.lit(1)).cast("int").alias(name))
    ours, theirs = blocks(left, "_rows"), blocks(right, "_cols")
    grid = F.broadcast(ours.join(theirs, group) if group else ours.crossJoin(theirs))
    key = [*group, "_row", "_col"]
    # A given number of partitions is not merged by size: tiles are small, but take long.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def spread(df: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        placed = df.join(grid, group) if group else df.crossJoin(grid)
        # Named anew, as both sides may come from one table.
        return placed.select(*[F.col(c).alias(c) for c in df.columns], F.pmod(F.xxhash64(*df.columns), own_blocks).cast("int").alias(own),
                             F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1)).alias(other)).repartition(tasks, *key)

    rows = spread(left, "_row", "_rows", "_col", "_cols").groupBy(*key)
    return rows.cogroup(spread(right, "_col", "_cols", "_row", "_rows").groupBy(*key)).applyInPandas(compare, schema)


def common_elements(asked: Iterable, held: Iterable) -> Iterator[np.ndarray]:
    """For each set of ``asked``, the number of its elements that each set of ``held`` has."""
    places, n = defaultdict(list), 0
    for n, elements in enumerate(held, 1):
        for element in elements:
            places[element].append(n - 1)
    places = {element: np.array(found) for element, found in places.items()}
    for elements in asked:
        found = [places[e] for e in elements if e in places]
        yield np.bincount(np.concatenate(found), minlength=n) if found else np.zeros(n, dtype=int)
