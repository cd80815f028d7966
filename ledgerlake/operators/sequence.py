"""Dense numbering within groups without funnelling a group through one task.

``row_number()`` over a window partitioned by ``dataset`` sorts a whole drop in
a single task; one drop may hold a third of all rows.  Instead:

1. range-partition the rows on ``(group, order)`` so every partition holds a
   contiguous slice of the global order (hot groups span many partitions);
2. sort within partitions, stamp each row with its partition id and a
   monotonically increasing id, and checkpoint, which fixes those values;
3. a group's rows are consecutive within a partition, so a row's place in its
   slice is its id less the slice's first id: no window over the rows;
4. add each slice's starting offset from a per-(partition, group) table.
   Because slices are contiguous, that table has at most
   ``partitions + groups`` rows, so broadcasting it is size-bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.session import cut_lineage

_PART, _MONO = "_seq_part", "_seq_mono"


def dense_sequence(df: DataFrame, group_cols: list[str], order_cols: list[str], name: str = "seq",
                   weights: dict[str, str] | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group in ``order_cols`` order.

    ``weights`` maps an output column to a numeric input column; the output is
    the sum of that column over the rows before this one in the same group
    (0 for the first row).  Rows that tie in ``order_cols`` are numbered in any order.
    """
    weights = weights or {}
    keys = [*group_cols, *order_cols]
    ranged = (df.repartitionByRange(*keys)
              .sortWithinPartitions(*keys)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_MONO, F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    if weights:  # sums over a slice need its rows in order; a slice is bounded by its partition
        before = Window.partitionBy(_PART, *group_cols).orderBy(_MONO).rowsBetween(Window.unboundedPreceding, -1)
        ranged = ranged.withColumns({f"_local_{out}": F.coalesce(F.sum(col).over(before), F.lit(0))
                                     for out, col in weights.items()})

    slices = ranged.groupBy(_PART, *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_MONO).alias("_first"),
        *[F.sum(col).alias(f"_sum_{out}") for out, col in weights.items()])
    prior = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        F.col(_PART).alias("_slice"), *[F.col(c).alias(f"_of_{c}") for c in group_cols],
        (F.coalesce(F.sum("_n").over(prior), F.lit(0)) - F.col("_first") + 1).alias("_n0"),
        *[F.coalesce(F.sum(f"_sum_{out}").over(prior), F.lit(0)).alias(f"_off_{out}") for out in weights])

    same_slice = F.col(_PART) == F.col("_slice")
    for c in group_cols:
        same_slice = same_slice & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    numbered = ranged.join(F.broadcast(offsets), same_slice)
    numbered = numbered.withColumn(name, (F.col("_n0") + F.col(_MONO)).cast("long"))
    for out in weights:
        numbered = numbered.withColumn(out, (F.col(f"_off_{out}") + F.col(f"_local_{out}")).cast("long"))
    return numbered.select(*df.columns, name, *weights)
