"""Exported JSON documents: current versions, parsing, quarantine.

Input is a ``(path, modified, content)`` DataFrame: the ``filing_docs`` table,
or the files of an export folder read by :func:`read_document_files`.  A path's
current version is its latest ``modified``.  Only names ending exactly in
``.json`` are documents; a document must parse as one JSON object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ledgerlake.schemas import DOCUMENT, MANIFEST

READ_COLUMNS = ["dataset", "adsh", "startdate", "enddate", "year", "quarter", "symbol", "name", "country",
                "city", "bs", "cf", "ic"]


def current_versions(files: DataFrame) -> DataFrame:
    """One row per path: the version with the latest ``modified`` (copies collapse)."""
    latest = files.groupBy("path").agg(F.max(F.struct("modified", "content")).alias("v"))
    return latest.select("path", F.col("v.modified").alias("modified"), F.col("v.content").alias("content"))


#: Documents may hold text of any length, in plain JSON.
_JSON = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WITH_END = T.ArrayType(T.StructType([*DOCUMENT.fields, T.StructField("_end", T.LongType())]))


def classify_documents(files: DataFrame, versions: bool = True) -> DataFrame:
    """The current versions among ``files`` as ``path``, ``modified``, ``reason`` and ``document``, each parsed once.

    ``reason`` says why a file is no document: its ``name``, or that its content does not ``parse`` as one JSON object; else it is NULL.

    The parser ignores what follows a complete value.  So the content is put into an
    array before a closing element that holds the content's hash: unless both
    are found, and nothing else, the content was more or less than one object.

    ``versions=False`` says that no path occurs twice, as in a folder, so that the contents needn't be shuffled to find the current ones.
    """
    end = F.xxhash64("content")
    framed = F.concat(F.lit("["), F.col("content"), F.lit(', {"_end": '), end.cast("string"), F.lit("}]"))
    elements = F.from_json(framed, _WITH_END, _JSON)
    parsed = (current_versions(files) if versions else files).withColumns({"_elements": elements, "_hash": end})
    single = (F.size("_elements") == 2) & F.get("_elements", F.lit(0)).isNotNull() & (F.get("_elements", F.lit(1))["_end"] == F.col("_hash"))
    reason = F.when(~F.col("path").endswith(".json"), "name").when(~F.coalesce(single, F.lit(False)), "parse")
    return parsed.select("path", "modified", reason.alias("reason"), F.get("_elements", F.lit(0)).alias("document"))


def loadable_documents(classified: DataFrame) -> DataFrame:
    """Typed document rows of classified files.

    Keys are matched exactly (case-sensitive); a missing key or JSON null gives
    NULL; a missing or null ``data`` gives NULL arrays; an empty array stays empty.
    """
    segments = F.split(F.col("path"), "/")
    adsh = F.regexp_replace(F.element_at(segments, -1), r"\.json$", "")
    ok = classified.where(F.col("reason").isNull()).select(
        F.element_at(segments, -2).alias("dataset"), adsh.alias("adsh"), F.col("document").alias("d"))
    return ok.select(
        "dataset", "adsh",
        F.col("d.startDate").alias("startdate"), F.col("d.endDate").alias("enddate"),
        F.col("d.year").alias("year"), F.col("d.quarter").alias("quarter"),
        F.col("d.symbol").alias("symbol"), F.col("d.name").alias("name"),
        F.col("d.country").alias("country"), F.col("d.city").alias("city"),
        F.col("d.data.bs").alias("bs"), F.col("d.data.cf").alias("cf"), F.col("d.data.ic").alias("ic"))


def rejected_files(classified: DataFrame) -> DataFrame:
    """Classified files that are not loadable documents, with reason ``name`` or ``parse``."""
    return classified.where(F.col("reason").isNotNull()).select("path", "modified", "reason")


def read_json_documents(files: DataFrame, versions: bool = True) -> DataFrame:
    """Typed rows of the current, loadable documents among ``files``; ``versions`` as in :func:`classify_documents`."""
    return loadable_documents(classify_documents(files, versions))


def quarantine_documents(files: DataFrame) -> DataFrame:
    """Current files that are not loadable documents, with reason ``name`` or ``parse``."""
    return rejected_files(classify_documents(files))


def read_document_files(spark: SparkSession, *folders: str) -> DataFrame:
    """``(path, modified, content)`` of all files in ``folders``, such as ``exportFiles/2016q4``.

    ``path`` keeps the last three parts of a file's path (``exportFiles/<dataset>/<file>``), so it has the same shape as stored rows.
    """
    if not folders:
        return spark.createDataFrame([], "path string, modified timestamp, content string")
    files = spark.read.format("text").option("wholetext", "true").load(list(folders))
    return files.select(F.regexp_extract("_metadata.file_path", "([^/]+/[^/]+/[^/]+)$", 1).alias("path"),
                        F.col("_metadata.file_modification_time").alias("modified"), F.col("value").alias("content"))


def read_exported_files(spark: SparkSession, out_root: str) -> DataFrame:
    """The files of the current export under ``out_root``, as its manifest names them; files of earlier runs are left out."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{out_root}/export_manifest")
    folders = manifest.select(F.regexp_replace("path", "/[^/]+$", "").alias("folder")).distinct()
    return read_document_files(spark, *sorted(r["folder"] for r in folders.collect()))  # one per quarterly drop
