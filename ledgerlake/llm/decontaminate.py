"""Benchmark decontamination: find passages of test items in training documents and take them out.

The test items' word windows form a hash set that is broadcast to the
executors.  Documents are scanned window by window with rolling numpy hashes;
each hit is verified word by word.  A test set beyond ``BLOCK_CHARS`` characters is
processed in blocks, so the broadcast never grows with it.
"""

from __future__ import annotations

from itertools import repeat

from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.texts import map_texts, pack, stored, unpack

#: Characters of test items in one broadcast hash set.
BLOCK_CHARS = 8_000_000


def _word_table():
    """Byte table for splitting: A-Z become lower case; other ASCII characters than letters and digits, blanks."""
    keep = set(b"abcdefghijklmnopqrstuvwxyz0123456789") | set(range(128, 256))
    return bytes(b if b in keep else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def window_set(items: list[tuple], window: int) -> tuple[dict, dict]:
    """The distinct word windows of ``(item, text)`` pairs: a word numbering, and sorted hashes by window length."""
    import numpy as np

    vocabulary: dict[bytes, int] = {}
    found: dict[int, dict[tuple, set]] = {}
    table = _word_table()
    for item, text in items:
        words = (text or "").encode("utf-8", "surrogatepass").translate(table).split()
        ids = [vocabulary.setdefault(w, len(vocabulary)) for w in words]
        size = min(window, len(ids))
        for i in range(len(ids) - size + 1 if size else 0):
            found.setdefault(size, {}).setdefault(tuple(ids[i:i + size]), set()).add(item)
    lengths = {}
    for size, windows in found.items():
        rows = np.array(list(windows), np.int64).reshape(-1, size)
        seed = 0
        while True:  # a multiplier under which no two of these windows share a hash
            factors = np.random.default_rng(seed).integers(1, 2**63, size, np.uint64) | np.uint64(1)
            hashes = (rows.astype(np.uint64) * factors).sum(axis=1, dtype=np.uint64)
            if len(np.unique(hashes)) == len(hashes):
                break
            seed += 1
        order = np.argsort(hashes)
        owners = list(windows.values())
        lengths[size] = (factors, hashes[order], rows[order], [owners[k] for k in order])
    return vocabulary, lengths


def scan(windows: tuple[dict, dict], words: list[bytes]):
    """Which words lie inside an occurring window, and the items that own such windows."""
    import numpy as np

    hit, items = np.zeros(len(words), bool), set()
    vocabulary, lengths = windows
    ids = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
    known = np.concatenate(([0], np.cumsum(ids >= 0)))
    for size, (factors, hashes, rows, owners) in lengths.items():
        # Only windows made of words of the test items can match.
        starts = np.flatnonzero(known[size:] - known[:-size] == size) if len(words) >= size else []
        if not len(starts):
            continue
        rolled = np.zeros(len(starts), np.uint64)
        for k in range(size):
            rolled += ids[starts + k].astype(np.uint64) * factors[k]
        at = np.minimum(np.searchsorted(hashes, rolled), len(hashes) - 1)
        same = hashes[at] == rolled
        starts, at = starts[same], at[same]
        verified = (ids[starts[:, None] + np.arange(size)] == rows[at]).all(axis=1)
        for start in starts[verified]:
            hit[start:start + size] = True
        for k in np.unique(at[verified]):
            items |= owners[k]
    return hit, items


FOUND = "n_words long, hit_words array<int>, hit_items array<string>"


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (positions inside an occurring window) and ``hit_items``.

    ``items(item_id, text)`` are the test items.  Words are runs of ASCII letters,
    digits and non-ASCII characters, A-Z lower-cased.  An item's windows are its
    runs of ``window`` words; a shorter item is one window, one without words none.
    NULL texts have no words.  An item with a NULL ``item_id`` marks words but is
    not listed.  Columns of ``docs`` with these three names are replaced.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-2 * chars // block_chars)) if chars > block_chars else 1
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else items
        windows = spark.sparkContext.broadcast(window_set([tuple(r) for r in mine.distinct().collect()], window))
        found = map_texts(docs, FOUND, lambda windows=windows: _scanner(windows.value))
        if block:
            found = (found.withColumn("hit_words", F.array_sort(F.array_union("hit_words", "_words")))
                     .withColumn("hit_items", F.array_sort(F.array_union("hit_items", "_items")))
                     .drop("_words", "_items"))
        if block < blocks - 1:
            docs = stored(found, "passages").withColumnsRenamed({"hit_words": "_words", "hit_items": "_items"})
    return found


def _scanner(windows: tuple[dict, dict]):
    import numpy as np

    table = _word_table()

    def compute(texts):
        counts, words_hit, items_hit = [], [], []
        for text in texts:
            words = text.encode("utf-8", "surrogatepass").translate(table).split() if text else []
            hit, items = scan(windows, words)
            counts.append(len(words))
            words_hit.append(np.flatnonzero(hit).tolist())
            items_hit.append(sorted(i for i in items if i is not None))
        return counts, words_hit, items_hit

    return compute


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, action: str = "spans") -> DataFrame:
    """Documents without passages of the test items, in the columns of ``docs``.

    ``action="documents"`` drops every document with a hit.  ``"spans"`` cuts each
    run of hit words, from its first to its last character, leaves a line break
    in its place and keeps the document, unless no word is left.  Documents without a hit stay as
    they are, NULL and empty texts included.  A passage that only a cut brings
    together is found by a second run.
    """
    found = find_passages(pack(docs, "text"), items, window)
    clean = F.size("hit_words") == 0
    if action == "documents":
        return unpack(found.where(clean), docs, "text")
    if action != "spans":
        raise ValueError(f"action is 'spans' or 'documents', not {action!r}")

    def start():
        import re

        pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
        return lambda pairs: [[_cut(pattern, p["text"], p["hit_words"]) if p["hit_words"] else p["text"]
                               for p in pairs]]

    rest = found.where(clean | (F.size("hit_words") < F.col("n_words")))
    cut = map_texts(rest.select("_row", F.struct("text", "hit_words").alias("_hits")), "text string", start, "_hits")
    return unpack(cut, docs, "text")


def _cut(pattern, text: str, hits: list[int]) -> str:
    inside, parts, at, last = set(hits), [], 0, -2
    for n, m in enumerate(pattern.finditer(text)):
        if n in inside:
            if last != n - 1:
                parts.append(text[at:m.start()])
            at, last = m.end(), n
    return "\n".join([*parts, text[at:]])
