from pyspark.sql import functions as F

from ledgerlake.plans import jobs
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming import incremental
from tests.conftest import data_dir


def test_incremental_load_equals_batch_build(spark, scratch):
    docs = read_table(spark, data_dir("sf0.01"), "filing_docs").select("path", "modified", "content")
    middle = docs.select(F.col("modified").cast("double").alias("t")).approxQuantile("t", [0.5], 0.0)[0]
    early = docs.where(F.col("modified").cast("double") <= middle)
    late = docs.where(F.col("modified").cast("double") > middle)
    inbox, out_root, checkpoint = f"{scratch}/inbox", f"{scratch}/tables", f"{scratch}/_checkpoint"

    early.write.mode("append").parquet(inbox)
    incremental.start_incremental_load(spark, inbox, out_root, checkpoint)
    late.write.mode("append").parquet(inbox)
    incremental.start_incremental_load(spark, inbox, out_root, checkpoint)
    # a restart with nothing new changes nothing
    incremental.start_incremental_load(spark, inbox, out_root, checkpoint)
    streamed = sorted(map(tuple, incremental.current_facts(spark, out_root).collect()))

    batch_root = f"{scratch}/batch"
    landing = jobs.load_landing(docs, batch_root)
    batch = sorted(map(tuple, jobs.write_statement_tables(landing, batch_root).collect()))
    assert streamed == batch and len(batch) > 0

    # replaying a batch that was already applied leaves the tables unchanged
    incremental.apply_export_batch(spark.read.parquet(inbox), out_root)
    assert sorted(map(tuple, incremental.current_facts(spark, out_root).collect())) == batch
