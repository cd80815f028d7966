"""Helpers shared by the operators: Arrow maps over texts, stored intermediate tables, text identity."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from ledgerlake.session import stored as stored

#: ASCII white space, the separators of words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"


def map_texts(docs: DataFrame, added: str, start: Callable, text: str = "text") -> DataFrame:
    """``docs`` with the columns of the DDL string ``added``, computed in Python from the text column.

    ``start()`` runs once per task and returns a function from a list of texts
    (NULL as ``None``) to one list of values per added column.  Existing
    columns of the same names are replaced.  Batches are bounded in bytes by
    ``spark.sql.execution.arrow.maxBytesPerBatch``.
    """
    fields = StructType.fromDDL(added)
    base = docs.drop(*fields.names)
    schema = StructType([*base.schema.fields, *fields.fields])

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_type

        compute = start()
        types = [to_arrow_type(f.dataType) for f in fields.fields]
        for batch in batches:
            values = compute(batch.column(batch.schema.names.index(text)).to_pylist())
            new = [pa.array(v, type=t) for v, t in zip(values, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *fields.names])

    return base.mapInArrow(run, schema)


def text_key(text: str = "text") -> F.Column:
    """A 64-bit key of a text; NULL counts as the empty text."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def pack(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others in one struct ``_row``, where their names can't clash with new ones."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*others or [F.lit(True).alias("none")]).alias("_row"))


def unpack(packed: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` out of a table that :func:`pack` made, in their order."""
    return packed.select(*[F.col(c) if c in used else F.col(f"_row.`{c}`") for c in docs.columns])
