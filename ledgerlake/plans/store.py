"""Writers: per-filing JSON files, partitioned tables, CSV and JSON exports.

Tables are Parquet partitioned by ``dataset`` (facts also by ``statement``)
and written with dynamic partition overwrite, so a rebuild replaces exactly
the datasets it produced and leaves the others alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from ledgerlake.schemas import MANIFEST
from ledgerlake.session import checkpoint_dir
from ledgerlake.sources.files import open_store, qualified


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's outputs inside the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def write_document_files(serialized: DataFrame, root: str) -> DataFrame:
    """Write each document's JSON text to ``<root>/<dataset>/<adsh>.json`` from the executors.

    Returns a manifest ``(dataset, adsh, path, bytes)``.  Writing is
    idempotent (same name, same bytes), so a retried task is harmless.  Names
    that would escape the folder are refused.  A rebuilt drop goes to a new ``root``,
    so that files of filings no longer produced are not among its files.
    """
    root = qualified(serialized.sparkSession, root)

    def write(batches):
        import pandas

        filesystem, base = open_store(root)

        def safe(part):
            return bool(part) and part not in (".", "..") and "/" not in part and "\\" not in part

        made = set()
        for pdf in batches:
            out = []
            for dataset, adsh, text in zip(pdf["dataset"], pdf["adsh"], pdf["json"]):
                if not (safe(dataset) and safe(adsh)):
                    raise ValueError(f"unsafe document name {dataset!r}/{adsh!r}")
                folder = f"{base}/{dataset}"
                if folder not in made:
                    filesystem.create_dir(folder, recursive=True)
                    made.add(folder)
                data = text.encode("utf-8")
                with filesystem.open_output_stream(f"{folder}/{adsh}.json") as stream:
                    stream.write(data)
                out.append((dataset, adsh, f"{root}/{dataset}/{adsh}.json", len(data)))
            yield pandas.DataFrame(out, columns=["dataset", "adsh", "path", "bytes"])

    return serialized.select("dataset", "adsh", "json").mapInPandas(
        write, MANIFEST)


def _spread(df: DataFrame, partition_cols: list[str], order_cols: list[str]) -> DataFrame:
    """Group rows by partition folder before a partitioned write without funnelling a folder into one task.

    The ``rebalance`` hint hash-partitions on the partition columns and lets
    Adaptive Query Execution split an oversized partition (a large dataset)
    across several tasks and merge small ones, so each task writes into few
    folders and no task writes a whole large dataset.  Unlike range
    partitioning it needs no sampling pass over its (often costly) input.
    ``order_cols`` sorts rows within each task.
    """
    spread = df.hint("rebalance", *partition_cols) if partition_cols else df.hint("rebalance")
    return spread.sortWithinPartitions(*partition_cols, *order_cols) if order_cols else spread


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], order_cols: list[str] = ()) -> None:
    """Replace the partitions present in ``df`` and keep all others."""
    (_spread(df, partition_cols, list(order_cols)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path))


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str], datasets: list[str],
                       order_cols: list[str] = (), present: DataFrame | None = None) -> None:
    """Replace the listed datasets' partitions as a whole, in one write.

    Dynamic overwrite replaces every partition the new rows fill.  A stored
    partition of a listed dataset that the new rows no longer fill (a
    statement that became empty, a dataset with no loadable rows) would
    survive that, so each such partition is then overwritten with no rows.
    ``present`` may give the partition values the new rows fill, from a source
    cheaper than ``df`` itself; otherwise they are read off ``df``.
    """
    spark = df.sparkSession
    fresh = df.where(F.col("dataset").isin(datasets))
    write_partitioned(fresh, path, partition_cols, order_cols)
    # Only the partition columns are needed here, so column pruning keeps this pass light.
    source = fresh if present is None else present.where(F.col("dataset").isin(datasets))
    present = {tuple(str(v) for v in r) for r in source.select(*partition_cols).distinct().collect()}
    empty = spark.createDataFrame([], fresh.drop(*partition_cols).schema)
    for values in _stored_partitions(spark, path, partition_cols, datasets):
        if values not in present:
            folder = "/".join([path.rstrip("/")] + [f"{c}={v}" for c, v in zip(partition_cols, values)])
            empty.write.mode("overwrite").parquet(folder)


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A stored table in its known layout, which a table without any rows has no file to tell."""
    return spark.read.schema(schema).parquet(path)


def _stored_partitions(spark: SparkSession, path: str, partition_cols: list[str], datasets: list[str]):
    """Partition value tuples stored under ``path`` for the listed datasets, or for all if ``datasets`` is None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    found = [((), root)]
    for depth, col in enumerate(partition_cols):
        deeper = []
        for values, folder in found:
            for status in fs.listStatus(folder):
                name = status.getPath().getName()
                if status.isDirectory() and name.startswith(f"{col}="):
                    value = name[len(col) + 1:]
                    if depth == 0 and datasets is not None and value not in datasets:
                        continue
                    deeper.append((values + (value,), status.getPath()))
        found = deeper
    return [values for values, _ in found]


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with one header line, commas, RFC-4180 quoting, NULL as an empty field.

    Tasks write parts of the file; only the first has the header, so the parts joined in the order of their names are one CSV file.
    """
    options = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "",
               "emptyValue": '""'}
    lines = df.select(F.to_csv(F.struct(*[F.col(f"`{c}`") for c in df.columns]), options).alias("value"))
    names = df.sparkSession.range(1, numPartitions=1).select(F.to_csv(F.struct(*[F.lit(c).alias(c) for c in df.columns]), options).alias("value"))
    names.union(lines).write.mode("overwrite").text(path)


def stored_datasets(spark: SparkSession, path: str) -> set[str]:
    """The datasets that a stored table has partitions of."""
    return {values[0] for values in _stored_partitions(spark, path, ["dataset"], None)}
