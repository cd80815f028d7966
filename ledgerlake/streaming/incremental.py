"""Incremental load of exported documents with Structured Streaming.

Export rows ``(path, modified, content)`` arrive as Parquet files in an inbox
folder.  A file stream with a checkpoint hands each new set of files to
``foreachBatch`` exactly once per commit; the batch function

1. merges the batch into the ``documents_current`` state table (latest
   ``modified`` per path, partitioned by dataset), reading only the datasets
   the batch touches;
2. rebuilds those datasets' landing rows, quarantine rows, ``main`` and fact
   partitions as a whole, so ids equal those of a batch build;
3. runs the data checks on those datasets.

A replayed batch merges to the same state and rebuilds the same partitions,
so a restart after a failure between the writes and the commit is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from ledgerlake.operators import warehouse
from ledgerlake.plans.jobs import read_statement_tables, update_check_summary
from ledgerlake.plans.store import read_stored, replace_partitions
from ledgerlake.schemas import LANDING, LANDING_COLUMNS
from ledgerlake.session import cut_lineage
from ledgerlake.sources import documents as docsrc

EXPORT_ROW = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("content", T.StringType()),
])


def _dataset_of(path: F.Column) -> F.Column:
    """Folder name before the file name, '' for files at the top."""
    return F.coalesce(F.element_at(F.split(path, "/"), -2), F.lit(""))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def apply_export_batch(batch: DataFrame, out_root: str) -> list[str]:
    """Merge one batch of export rows and rebuild every dataset it touches. Returns those datasets."""
    spark = batch.sparkSession
    rows = batch.select("path", "modified", "content").withColumn("dataset", _dataset_of(F.col("path")))
    touched = sorted(r["dataset"] for r in rows.select("dataset").distinct().collect())
    if not touched:
        return touched
    state_path = f"{out_root}/documents_current"
    merged = rows
    if _exists(spark, state_path):
        old = spark.read.parquet(state_path).where(F.col("dataset").isin(touched))
        merged = merged.unionByName(old.select("path", "modified", "content", "dataset"))
    current = docsrc.current_versions(merged).withColumn("dataset", _dataset_of(F.col("path")))
    current = cut_lineage(current)
    replace_partitions(current, state_path, ["dataset"], touched, ["path"], present=current.select("dataset"))

    state = spark.read.parquet(state_path).where(F.col("dataset").isin(touched)).drop("dataset")
    classified = cut_lineage(docsrc.classify_documents(state))
    documents = docsrc.loadable_documents(classified)
    landing = warehouse.landing_from_documents(documents)
    quarantine = docsrc.rejected_files(classified).withColumn("dataset", _dataset_of(F.col("path")))
    replace_partitions(landing, f"{out_root}/landing", ["dataset"], touched, ["adsh"],
                       present=documents.select("dataset"))
    replace_partitions(quarantine, f"{out_root}/quarantine", ["dataset"], touched, ["path"],
                       present=quarantine.select("dataset"))

    stored_landing = read_stored(spark, f"{out_root}/landing", LANDING).where(F.col("dataset").isin(touched))
    numbered = warehouse.landing_with_offsets(
        stored_landing.select(*LANDING_COLUMNS).withColumnRenamed("secyear", "year")
        .withColumnRenamed("secquarter", "quarter").drop("id"))
    # Filled partitions read off the stored landing rows rather than by rebuilding the tables twice.
    filled = None
    for s in ("bs", "cf", "ic"):
        part = stored_landing.where(F.size(s) > 0).select("dataset", F.lit(s).alias("statement"))
        filled = part if filled is None else filled.unionByName(part)
    replace_partitions(warehouse.main_table(numbered), f"{out_root}/main", ["dataset"], touched, ["main_id"],
                       present=stored_landing.select("dataset"))
    replace_partitions(warehouse.statement_facts(numbered), f"{out_root}/facts", ["dataset", "statement"], touched,
                       ["item_id"], present=filled)
    main, facts = read_statement_tables(spark, out_root)
    update_check_summary(main, facts, out_root, touched)
    return touched


def start_incremental_load(spark: SparkSession, inbox: str, out_root: str, checkpoint: str,
                           max_files_per_trigger: int | None = None):
    """Process every export file in ``inbox`` not yet committed in ``checkpoint``, then stop.

    Returns the finished streaming query.  Files are taken oldest first.
    """
    reader = spark.readStream.schema(EXPORT_ROW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(inbox)
    query = (stream.writeStream
             .foreachBatch(lambda batch, epoch: apply_export_batch(batch, out_root))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def current_facts(spark: SparkSession, out_root: str) -> DataFrame:
    """The fact table as the incremental load has left it."""
    _, facts = read_statement_tables(spark, out_root)
    return facts
