"""Near-duplicate documents by SimHash fingerprints, compared exactly tile by tile.

A fingerprint bit is set when it is set in over half of the hashes of the
text's word shingles.  Equal fingerprints collapse first.  The distinct ones are
packed into tiles of equal population counts, one count per 16-bit quarter.
Two fingerprints within ``radius`` bits have quarter counts that differ by
``radius`` in total at most, so other pairs of tiles are skipped unread; the rest
are compared completely with exclusive-or and bit counts.  A pair of tiles
returns a spanning forest of its links, never all of its pairs.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.texts import map_texts, pack, stored, text_key, unpack

TILE = 8192


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` with ``fingerprint``: the SimHash of the whole text as a 64-bit integer.

    A-Z are lower-cased; a shingle is ``words`` consecutive words, repeats
    included; a shorter text is one shingle; a text without words or NULL has fingerprint 0.
    """
    def start():
        import numpy as np
        from xxhash import xxh64_intdigest

        def one(text):
            tokens = text.encode("utf-8", "surrogatepass").lower().split() if text else ()
            if not tokens:
                return 0
            joined = memoryview(b" ".join(tokens))
            ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
            starts = np.concatenate(([0], ends[:-1] + 1))
            n = max(1, len(tokens) - words + 1)
            pairs = zip(starts[:n].tolist(), ends[-n:].tolist())
            hashes = np.fromiter((xxh64_intdigest(joined[a:b], seed) for a, b in pairs), np.uint64, n)
            counts = np.zeros(64, np.int64)
            for at in range(0, n, 65536):
                counts += np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1,
                                        bitorder="little").sum(axis=0, dtype=np.int64)
            return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])

        return lambda texts: [[one(t) for t in texts]]

    return map_texts(docs, "fingerprint long", start)


def _quarters(fp: str) -> list[F.Column]:
    return [F.bit_count(F.shiftrightunsigned(F.col(fp), 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]


def spanning_forest(x, y, radius: int, cells: int = 2_000_000) -> tuple:
    """Links of each member to the first member it reaches within two tiles, which are compared ``cells`` pairs at a time."""
    import numpy as np

    nodes = np.concatenate((x, y))
    label = np.arange(len(nodes))
    strip = max(1, cells // len(y))
    for at in range(0, len(x), strip):
        i, j = np.nonzero(np.bitwise_count(x[at:at + strip, None] ^ y[None, :]) <= radius)
        i, j = i + at, j + len(x)
        # Every label is a root here.  Only roots move, and all their members with them, so links of earlier strips hold.
        while len(i):
            a, b = label[i], label[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label != label[label]).any():
                label = label[label]
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[linked], nodes[label[linked]]


def links(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``radius`` bits of each other."""
    base = 17
    key = sum((q * base ** i for i, q in enumerate(_quarters("fingerprint"))), F.lit(0))
    keyed = distinct.select("fingerprint", key.cast("int").alias("key"))
    # At most 17^4 keys, whatever the number of documents.
    sizes = keyed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / F.lit(TILE)).alias("parts"))
    tiles = stored(
        keyed.join(sizes, "key")
        .groupBy("key", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int").alias("part"))
        .agg(F.collect_list("fingerprint").alias("members")), "tiles")

    # One step of each opposite pair: the later tile looks for the earlier one.
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius]
    steps = [s for s in steps if s >= (0, 0, 0, 0)]
    near = F.explode(F.array(*[F.struct(*[F.lit(d).alias(f"d{i}") for i, d in enumerate(s)]) for s in steps]))
    digits = [F.floor(F.col("key") / base ** i).cast("int") % base for i in range(4)]
    moved = [digits[i] + F.col(f"step.d{i}") for i in range(4)]
    inside = moved[0].between(0, 16)
    for m in moved[1:]:
        inside = inside & m.between(0, 16)
    left = (tiles.select("key", "part", near.alias("step")).where(inside)
            .select(F.col("key").alias("own"), F.col("part").alias("own_part"),
                    sum((m * base ** i for i, m in enumerate(moved)), F.lit(0)).cast("int").alias("key")))
    pairs = (left.join(tiles.select("key", "part"), "key")
             .where((F.col("own") != F.col("key")) | (F.col("own_part") <= F.col("part"))))
    with_own = pairs.join(tiles.select(F.col("key").alias("own"), F.col("part").alias("own_part"),
                                       F.col("members").alias("x")), ["own", "own_part"])
    both = with_own.join(tiles.select("key", "part", F.col("members").alias("y")), ["key", "part"])

    def compare(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            x, y = batch.column(0), batch.column(1)
            bits = lambda row: row.values.to_numpy(zero_copy_only=False).view(np.uint64)
            found = [spanning_forest(bits(x[k]), bits(y[k]), radius) for k in range(batch.num_rows)]
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
                keep = a != b  # a tile compared with itself holds every member twice
                yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], names=["a", "b"])

    return both.select("x", "y").mapInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``(doc_id, text_key, fingerprint, component, component_id)`` for every row of ``docs``.

    Documents whose fingerprints are linked within ``radius`` bits, directly or
    over others, form one ``component``; ``component_id`` is its smallest
    ``doc_id``.  Rows with a NULL ``doc_id`` take part; a component of such rows
    alone has a NULL ``component_id``.  ``text_key`` tells apart rows that repeat
    a ``doc_id`` with another text.
    """
    prints = stored(fingerprints(docs.select("doc_id", "text"), words)
                    .select("doc_id", text_key().alias("text_key"), "fingerprint"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    found = connected_components(links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    # Only fingerprints with a neighbour are in `found`; all others stand alone.
    joined = distinct.join(found, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    names = (joined.where(F.col("component") != F.col("fingerprint")).groupBy("component")
             .agg(F.min("first").alias("other")))
    roots = joined.where(F.col("component") == F.col("fingerprint")).select("component", "first")
    named = roots.join(names, "component", "left").select("component", F.least("first", "other").alias("component_id"))
    members = joined.select("fingerprint", "component").join(named, "component")
    return prints.join(members, "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """One document of every near-duplicate group, with all its columns: the one with the smallest ``doc_id``.

    A NULL ``doc_id`` comes last.  Repeated rows count as copies, so one of them stays.
    """
    groups = stored(group_near_duplicates(docs, words, radius), "near-duplicate-groups")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    best = groups.groupBy("component").agg(F.min(order).alias("best"))
    winners = best.select(F.col("best.doc_id").alias("doc_id"), F.col("best.text_key").alias("text_key"))
    copies = groups.groupBy("doc_id", "text_key").agg(F.count(F.lit(1)).alias("copies"))
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])
    winners = stored(winners.join(copies, same(winners, copies)).select(winners["doc_id"].alias("keep_id"),
                     winners["text_key"].alias("keep_key"), "copies"), "kept-documents")
    packed = pack(docs, "doc_id", "text")
    kept = packed.join(winners, F.col("doc_id").eqNullSafe(F.col("keep_id")) & (text_key() == F.col("keep_key")))
    repeated = kept.where("copies > 1").dropDuplicates(["keep_id", "keep_key"])
    return unpack(kept.where("copies = 1").unionByName(repeated), docs, "doc_id", "text")
