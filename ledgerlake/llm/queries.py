"""The corpus operators applied to whole stored tables: ``(spark, folder) -> DataFrame``.

Folders hold ``documents``, ``benchmark`` and ``labels`` as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm import (conversation_repair, decontaminate, line_dedup, mixing, personal_data, quality_model, quality_rules,
                            repeats, sharding, simhash, token_files, whitening)
from ledgerlake.llm.texts import stored
from ledgerlake.session import checkpoint_dir
from ledgerlake.sources.tables import read_table


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside a passage of the test items, and which items they come from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, read_table(spark, folder, "benchmark"))
    hits = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
                        (hits > 0).alias("contaminated"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality score by a model that never saw the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model.fit(docs, read_table(spark, folder, "labels").where(~held_out()))
    return quality_model.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, the words that the mix takes from it, and the output shards of its copies."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    sized = stored(mixing.measured(docs, seed=7).drop("text"), "document-sizes")
    drawn = mixing.with_draws(sized, mixing.plan_mix(sized, seed=7))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"),
                        F.array_sort(F.transform("draws", lambda d: d["shard"])).alias("mix_shards"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, folder, "documents"), words=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, text checksum, shard and place in the shard, shards being near equal in bytes."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = sharding.assign_shards(docs, shards=16, carry=["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the measures behind the quality rules, and whether base and certified rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    measured = stored(quality_rules.measure_texts(docs).drop("text"), "text-measures")
    cutoffs = quality_rules.certified_cutoffs(measured, read_table(spark, folder, "labels"))
    return quality_rules.judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all texts as token files and read them back: per document its place, length and checksum."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    root = token_files.token_folder(checkpoint_dir(spark))
    manifest = token_files.write_token_files(docs, root, tokenizer, end_id=1, by_word=True)
    return token_files.read_token_files(manifest, summary=True)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of plain identifiers, a digest of their spans, and all spans, disguised ones included."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    plain = F.filter("personal_data", lambda s: ~s["disguised"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter(plain, lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"),
                        listed("personal_data").alias("spans"))


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, and the positions of those that repeat an earlier line up to a few changes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = line_dedup.repeated_lines(docs).groupBy("doc_id").agg(F.first("repeated").alias("repeated"))
    lines = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"))
    positions = F.coalesce("repeated", F.array().cast("array<int>"))
    return lines.join(found, "doc_id", "left").select(
        "doc_id", F.greatest("n_lines", F.lit(0)).alias("n_lines"), F.size(positions).cast("long").alias("n_repeated"),
        positions.alias("repeated"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per complete vector and component: its whitened value, and how well the components describe and decorrelate the table.

    Entries are put on an integer grid first, so ``deviation``, the squared distance from the mean times ``n`` squared, is exact.
    """
    on_grid = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100000)
    vectors = whitening.usable(read_table(spark, folder, "embeddings").select("vec_id", "embedding")).withColumn("embedding", on_grid)
    n, sums = whitening.column_sums(vectors)
    apart = F.zip_with("embedding", F.array(*[F.lit(s).cast("long") for s in sums]), lambda x, s: (n * x - s) * (n * x - s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda a, b: a + b)
    whitened = whitening.whiten(vectors, sums=(n, sums)).select(
        "vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"), "explained", "identity_error")
    return whitened.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                           F.get("explained", F.col("at")).alias("explained"), "identity_error")


def conversation_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per ``conv_id`` of ``conversations``: the faults of its ``turns``, the cheapest edits that mend it, and a digest of the result."""
    faults = stored(conversation_repair.find_faults(turns), "conversation-faults")
    plans = stored(conversation_repair.plan_repairs(faults), "conversation-plans")
    repaired = conversation_repair.repaired_turns(faults, plans)
    lines = F.array_sort(F.collect_list(F.struct("place", F.concat_ws(":", "role", "text").alias("line"))))
    texts = repaired.groupBy(F.col("conv_id").alias("_text_of")).agg(F.array_join(lines["line"], "\n").alias("repaired"))
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    whole = (ids.join(plans, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
             .join(texts, F.col("_id").eqNullSafe(F.col("_text_of")), "left"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return whole.select(F.col("_id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.sha2(F.coalesce("repaired", F.lit("")).cast("binary"), 256).alias("repaired_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, those inside 200-byte strings that occur more than once, and a digest of what is left."""
    cut = repeats.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), length=200)
    taken = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), taken.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
