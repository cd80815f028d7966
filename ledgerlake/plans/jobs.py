"""Jobs that write: document export, landing load, statement-table build and checks.

Each job writes its tables under an output root and returns what it wrote,
read back lazily.  The ``(spark, folder)`` forms write into a fresh folder
inside the shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.operators import checks, filings, stats, warehouse
from ledgerlake.operators.documents import DOCUMENT_COLUMNS
from ledgerlake.options import DEFAULT, ConvertOptions
from ledgerlake.plans.convert import Conversion, convert
from ledgerlake.plans.store import (fresh_folder, read_stored, replace_partitions, stored_datasets,
                                    write_document_files, write_partitioned)
from ledgerlake.session import cut_lineage
from ledgerlake.schemas import FACT_COLUMNS, FACTS, LANDING, LANDING_COLUMNS, MAIN, MAIN_COLUMNS
from ledgerlake.sources import documents as docsrc
from ledgerlake.sources.tables import RawTables, read_raw_tables, read_table


def export_conversion(conv: Conversion, out_root: str, json_files: bool = True,
                      datasets: list[str] | None = None) -> DataFrame:
    """Write a conversion's documents, rejected filings and per-dataset counts.

    Layout under ``out_root``: ``documents/`` and ``rejected/`` (Parquet by
    dataset), ``exports/<run>/exportFiles/<dataset>/<adsh>.json`` (one UTF-8
    JSON object per filing), ``export_manifest/`` (the current files, for :func:`read_exported_files`), ``rejection_counts/``
    (per reason) and ``dataset_summary/``.  Each converted dataset (``datasets``, or
    every dataset with submissions lines) is replaced as a whole, also when
    none of its filings is accepted any more; other datasets stay.  Returns the
    written documents of the converted datasets.
    """
    spark = conv.raw.submissions.sparkSession
    if datasets is None:
        # One row per quarterly drop: a small, bounded list.
        datasets = sorted(r["dataset"] for r in conv.raw.submissions.select("dataset").distinct().collect())
    documents_path = f"{out_root}/documents"
    # A dataset has documents exactly when it has an accepted filing; headers are cheap to list.
    replace_partitions(conv.documents, documents_path, ["dataset"], datasets, ["adsh"],
                       present=conv.headers.select("dataset"))
    written = (read_stored(spark, documents_path, conv.documents.schema).where(F.col("dataset").isin(datasets))
               .select(*DOCUMENT_COLUMNS))
    if json_files:
        # Each run has a folder of its own; the manifest is switched once its files are complete.
        manifest = write_document_files(conv.serialize_documents_of(written), f"{out_root}/exports/{uuid.uuid4().hex}/exportFiles")
        replace_partitions(manifest, f"{out_root}/export_manifest", ["dataset"], datasets, ["adsh"], present=written.select("dataset"))
    replace_partitions(conv.rejected, f"{out_root}/rejected", ["dataset"], datasets, ["adsh"],
                       present=conv.rejected.select("dataset"))
    rejected = read_stored(spark, f"{out_root}/rejected", conv.rejected.schema).where(F.col("dataset").isin(datasets))
    replace_partitions(filings.rejection_counts(rejected), f"{out_root}/rejection_counts", ["dataset"], datasets, ["reason"],
                       present=rejected.select("dataset"))
    # Items kept are counted from the written documents, not by converting again.
    kept = written.groupBy("dataset").agg(F.sum(F.size("bs") + F.size("cf") + F.size("ic")).cast("long").alias("items"))
    summary = stats.dataset_summary(conv.raw.submissions, conv.classified, kept)
    write_partitioned(summary, f"{out_root}/dataset_summary", ["dataset"])
    return written


def build_documents_job(raw: RawTables, dataset: str, out_root: str, options: ConvertOptions = DEFAULT) -> DataFrame:
    """Convert one dataset's raw lines into documents and write them; other datasets stay."""
    return export_conversion(convert(raw, options, dataset), out_root, datasets=[dataset])


def backfill_job(raw: RawTables, out_root: str, options: ConvertOptions = DEFAULT) -> DataFrame:
    """Convert every dataset present in one run with one shared ticker map."""
    return export_conversion(convert(raw, options), out_root)


def backfill_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every dataset of the stored raw tables into a fresh output folder."""
    return backfill_job(read_raw_tables(spark, folder), fresh_folder(spark, "backfill"))


def load_landing(files: DataFrame, out_root: str, datasets: list[str] | None = None, versions: bool = True) -> DataFrame:
    """Load current, loadable documents into ``landing/`` and set aside the rest in ``quarantine/``.

    Both are partitioned by dataset.  Without ``datasets`` every loaded dataset
    is replaced; with it, exactly those datasets are replaced as a whole (also
    when none of their files loads) and only their rows are returned.
    ``versions=False`` says that no path occurs twice in ``files``.
    """
    spark = files.sparkSession
    classified = cut_lineage(docsrc.classify_documents(files, versions))  # parsed once for all that follows
    documents = docsrc.loadable_documents(classified)
    landing = warehouse.landing_from_documents(documents)
    quarantine = docsrc.rejected_files(classified).withColumn(
        "dataset", F.coalesce(F.element_at(F.split("path", "/"), -2), F.lit("")))
    parsed = documents.select("dataset")
    replaced = datasets
    if replaced is None:  # a full load replaces whatever is stored or arrives; one entry per quarterly drop
        arriving = {r["dataset"] for r in parsed.union(quarantine.select("dataset")).distinct().collect()}
        replaced = sorted(arriving | stored_datasets(spark, f"{out_root}/landing")
                          | stored_datasets(spark, f"{out_root}/quarantine"))
    replace_partitions(landing, f"{out_root}/landing", ["dataset"], replaced, ["adsh"], present=parsed)
    replace_partitions(quarantine, f"{out_root}/quarantine", ["dataset"], replaced, ["path"],
                       present=quarantine.select("dataset"))
    stored = read_stored(spark, f"{out_root}/landing", LANDING).select(*LANDING_COLUMNS)
    return stored if datasets is None else stored.where(F.col("dataset").isin(datasets))


def load_landing_table(spark: SparkSession, folder: str) -> DataFrame:
    return load_landing(read_table(spark, folder, "filing_docs"), fresh_folder(spark, "landing"))


def write_statement_tables(landing: DataFrame, out_root: str, datasets: list[str] | None = None) -> DataFrame:
    """Build ``main`` and the fact table from landing rows, write them, then run the checks.

    ``main/`` is partitioned by dataset and ``facts/`` by dataset and statement,
    with ``bs``, ``cf`` and ``ic`` views.  The given datasets, or without
    ``datasets`` all that are stored or in ``landing``, are replaced as a whole:
    a statement that became empty loses its old rows.
    Verdicts go to ``check_summary/``.  Returns the written facts.
    """
    spark = landing.sparkSession
    numbered = warehouse.landing_with_offsets(
        landing.withColumnRenamed("secyear", "year").withColumnRenamed("secquarter", "quarter").drop("id"))
    main = warehouse.main_table(numbered)
    facts = warehouse.statement_facts(numbered)
    if datasets is None:
        arriving = {r["dataset"] for r in landing.select("dataset").distinct().collect()}
        datasets = sorted(arriving | stored_datasets(spark, f"{out_root}/main"))
    # Filled partitions read off the landing rows: a statement has items iff some array is non-empty.
    filled = None
    for s in ("bs", "cf", "ic"):
        part = landing.where(F.size(s) > 0).select("dataset", F.lit(s).alias("statement"))
        filled = part if filled is None else filled.unionByName(part)
    replace_partitions(main, f"{out_root}/main", ["dataset"], datasets, ["main_id"], present=landing.select("dataset"))
    replace_partitions(facts, f"{out_root}/facts", ["dataset", "statement"], datasets, ["item_id"], present=filled)
    stored_main, stored_facts = read_statement_tables(spark, out_root)
    update_check_summary(stored_main, stored_facts, out_root, datasets)
    return stored_facts


def update_check_summary(main: DataFrame, facts: DataFrame, out_root: str, datasets: list[str]) -> None:
    """Test the given datasets again and write all verdicts to ``check_summary/``.

    Failures are kept per dataset in ``check_failures/``, so datasets that did not change are not read.
    """
    path, changed = f"{out_root}/check_failures", F.col("dataset").isin(datasets)
    failures = cut_lineage(checks.dataset_failures(main.where(changed), facts.where(changed)))
    replace_partitions(failures, path, ["dataset"], datasets, ["test_name"], present=failures.select("dataset"))
    stored = main.sparkSession.read.schema("test_name string, failures long, dataset string").parquet(path)
    checks.summarize_failures(stored).write.mode("overwrite").parquet(f"{out_root}/check_summary")


def read_statement_tables(spark: SparkSession, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Stored ``main`` and fact tables, with ``bs``, ``cf`` and ``ic`` registered as temp views."""
    main = read_stored(spark, f"{out_root}/main", MAIN).select(*MAIN_COLUMNS)
    facts = read_stored(spark, f"{out_root}/facts", FACTS).select(*FACT_COLUMNS)
    main.createOrReplaceTempView("main")
    for statement in ("bs", "cf", "ic"):
        warehouse.statement_view(facts, statement).createOrReplaceTempView(statement)
    return main, facts


def build_statement_tables(spark: SparkSession, folder: str) -> DataFrame:
    out_root = fresh_folder(spark, "statements")
    landing = load_landing(read_table(spark, folder, "filing_docs"), out_root)
    return write_statement_tables(landing, out_root)


def check_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the tables from the exported documents and return the stored verdicts."""
    out_root = fresh_folder(spark, "statements")
    landing = load_landing(read_table(spark, folder, "filing_docs"), out_root)
    write_statement_tables(landing, out_root)
    return spark.read.parquet(f"{out_root}/check_summary")
