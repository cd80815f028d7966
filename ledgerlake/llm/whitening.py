"""Whitening of embeddings: equal spread in every direction, no correlation between components.

The centred vectors are a distributed ``BlockMatrix``.  Its transpose times
itself is the scatter matrix, one row and column per dimension, whose
eigenvectors are found locally.  A second multiplication projects all vectors.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.texts import pack
from ledgerlake.operators.sequence import dense_sequence

ROWS = 4096
#: Variance below this share of the total is rounding, not spread.
NO_SPREAD = 1e-12


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is complete: not NULL or empty, every entry finite, and as long as most others."""
    entry = lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf"))
    whole = vectors.where((F.size(column) > 0) & F.forall(column, entry))
    lengths = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return whole.where(F.size(column) == (lengths["length"] if lengths else 0))


def column_sums(vectors: DataFrame, column: str = "embedding") -> tuple[int, list]:
    """The number of vectors and the sum of each dimension, exact for integer vectors."""
    entries = vectors.select(F.posexplode(column).alias("i", "v"))
    rows = entries.groupBy("i").agg(F.sum("v").alias("s"), F.count("v").alias("n")).orderBy("i").collect()
    return (rows[0]["n"] if rows else 0), [r["s"] for r in rows]


def _scatter(matrix: BlockMatrix):
    """The transpose of ``matrix`` times ``matrix``; partial products are summed over groups of row blocks, not in one task."""
    groups = max(1, matrix.numRowBlocks // 4)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, groups)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 8, sums: tuple | None = None) -> DataFrame:
    """Every row with ``whitened``, its first ``components`` whitened values, all scaled to variance 1.

    Components are sorted by falling variance; ``explained`` is each one's share
    of the total variance, and ``identity_error`` the largest difference between
    the covariance of ``whitened`` and the identity matrix.  Vectors need equal
    lengths and finite entries (:func:`usable`); ``sums`` are their
    :func:`column_sums` if known.  A direction without any spread has no
    whitened value, so fewer components come back where equal vectors or few
    rows leave fewer; with none left, and for an empty table, the arrays are
    empty.  Repeated rows each count.  Own columns of the new names are replaced.
    """
    import numpy as np

    added = ("whitened", "explained", "identity_error")
    vectors = vectors.drop(*added)
    n, totals = sums or column_sums(vectors, column)
    nothing = F.array().cast("array<double>")
    without = vectors.select("*", nothing.alias("whitened"), nothing.alias("explained"), F.lit(0.0).alias("identity_error"))
    if not n:
        return without
    dims = len(totals)
    mean = F.array(*[F.lit(float(s) / n) for s in totals])
    packed = pack(vectors, column).withColumn("_order", F.xxhash64(column, "_row"))
    rows = dense_sequence(packed, [], ["_order"], "_number")
    centred = F.zip_with(F.col(column).cast("array<double>"), mean, lambda v, m: v - m)
    indexed = MLUtils.convertVectorColumnsFromML(
        rows.select((F.col("_number") - 1).alias("index"), array_to_vector(centred).alias("vector")), "vector")
    matrix = IndexedRowMatrix(indexed, n, dims).toBlockMatrix(ROWS, dims)

    spread, directions = np.linalg.eigh(_scatter(matrix) / n)
    kept = [i for i in np.argsort(-spread, kind="stable")[:components] if spread[i] > NO_SPREAD * spread.sum()]
    if not kept:
        return without
    project = directions[:, kept] / np.sqrt(spread[kept])
    block = Matrices.dense(dims, len(kept), project.flatten(order="F"))
    whitening = BlockMatrix(vectors.sparkSession.sparkContext.parallelize([((0, 0), block)], 1), dims, len(kept))
    whitened = matrix.multiply(whitening)
    error = float(np.abs(_scatter(whitened) / n - np.eye(len(kept))).max())
    values = whitened.toIndexedRowMatrix().rows.map(lambda r: (r.index + 1, r.vector.toArray().tolist())).toDF(
        "_number long, whitened array<double>")
    explained = F.array(*[F.lit(float(spread[i] / spread.sum())) for i in kept])
    own = [F.col(c) if c == column else F.col(f"_row.`{c}`") for c in vectors.columns]
    return rows.join(values, "_number").select(*own, "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
