"""Removal of long passages that occur more than once, by distributed prefix doubling.

A position is ranked by the bytes that start there.  The rank of twice as many
bytes is the pair of two ranks, one offset apart; Spark sorts the pairs, equal
neighbours are repeated, and what is unique drops out before the next, longer
round.  Ranks are 64-bit names of their bytes, so they need no exchange of
their own, and tasks double them locally up to ``SEED`` bytes.  Three rounds follow, at
``SEED``, ``2 * SEED`` and the full length.

The first two rounds rank few positions.  Every full-length string chooses the
position of the smallest rank inside it.  Equal strings choose alike, so a string
whose chosen position is unique is unique.  Neighbouring strings mostly share their choice and
form one *stretch*: a whole stretch that occurs again is settled at once.  Only strings of stretches
that agree in part are ranked one by one in the last round.

Between rounds a bit table of fixed size says what is still open.  It may let
unique positions through, which the next sort drops, but never loses any.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.texts import stored

SEED = 64
#: Strings looked at in one go, which bounds the memory that a long text takes; must stay below ``2 ** PLACE``.
PIECE, PLACE = 1 << 22, 23
#: Log2 of the bits in the table between rounds: 16 MB.
BITS = 27
ROWS = 1 << 19


def _pair(a, b):
    """The rank of two neighbouring strings."""
    import numpy as np

    rank = a * np.uint64(0x9E3779B97F4A7C15) + b
    rank ^= rank >> np.uint64(32)
    rank *= np.uint64(0xD6E8FEB86659FD93)
    rank ^= rank >> np.uint64(29)
    return rank


def _ranks(data):
    """The rank of the ``SEED`` bytes at every position of an array of bytes, doubled from single bytes."""
    import numpy as np

    ranks, size = data.astype(np.uint64), 1
    while size < SEED:
        a, b = ranks[:-size], ranks[size:]
        ranks = a | b << np.uint64(8 * size) if size < 8 else _pair(a, b)
        size *= 2
    return ranks


def _chosen(ranks, strings: int):
    """For every string of ``len(ranks) - strings + 1`` consecutive ones, the position of its smallest rank, the first of equal ones."""
    import numpy as np

    mask = np.uint64((1 << PLACE) - 1)
    least = ranks & ~mask | np.arange(len(ranks), dtype=np.uint64)
    size = 1
    while size < strings:
        step = min(size, strings - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return (least & mask).astype(np.int64)


def _open(table, ranks):
    """Which ranks the bit table has."""
    import numpy as np

    at = ranks & np.uint64((1 << BITS) - 1)
    return table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1


def bit_table(ranks: DataFrame):
    """A broadcast table of the 64-bit values in the only column of ``ranks``; its size is fixed, whatever their number."""
    import numpy as np

    at = F.col(ranks.columns[0]).bitwiseAND(F.lit((1 << BITS) - 1))
    words = ranks.groupBy(F.shiftright(at, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
    found = words.toArrow()
    table = np.zeros(1 << BITS - 6, np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return ranks.sparkSession.sparkContext.broadcast(table.view(np.uint8))


def _pieces(text: str | None, length: int):
    """``(offset, bytes)`` of overlapping pieces of a text; each string of ``length`` bytes starts in one of them."""
    import numpy as np

    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    for at in range(0, len(data) - length + 1, PIECE):
        yield at, data[at:at + PIECE + length - 1]


def _scan(docs: DataFrame, schema: str, work) -> DataFrame:
    """The rows, as tuples of integer arrays, that ``work(key, text)`` yields for every document."""
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches):
        import numpy as np
        import pyarrow as pa

        def batch(rows):
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in zip(*rows)], names=names)

        rows, count = [], 0
        for keys, texts in ((b.column(0), b.column(1)) for b in batches):
            for key, text in zip(keys.to_pylist(), texts):
                for found in work(key, text.as_py()):
                    rows.append(found)
                    count += len(found[0])
                    if count >= ROWS:
                        yield batch(rows)
                        rows, count = [], 0
        if rows:
            yield batch(rows)

    return docs.select("_key", "text").mapInArrow(run, schema)


def _seeds(length: int):
    """Round 1: the ranks of the chosen positions."""
    def work(key, text):
        import numpy as np

        for _, data in _pieces(text, length):
            ranks = _ranks(data)
            yield (ranks[np.unique(_chosen(ranks, length - SEED + 1))],)

    return work


def _stretches(text, length: int, repeated):
    """``(offset, bytes, ranks, chosen, first, end)`` per piece: stretches of strings whose ``SEED`` ranks are repeated and that choose alike."""
    import numpy as np

    for offset, data in _pieces(text, length):
        ranks = _ranks(data)
        alive = _open(repeated, ranks[_chosen(ranks, length - SEED + 1)])
        if not alive.any():
            continue
        chosen = _chosen(_pair(ranks[:-SEED], ranks[SEED:]), length - 2 * SEED + 1)
        edge = np.flatnonzero((chosen[1:] != chosen[:-1]) | (alive[1:] != alive[:-1])) + 1
        first, end = np.concatenate(([0], edge)), np.concatenate((edge, [len(chosen)]))
        yield offset, data, ranks, chosen, first[alive[first]], end[alive[first]]


def _pairs(length: int, repeated):
    """Round 2: the pairs of ranks at the chosen positions, with their stretch and a name of all its bytes."""
    def work(key, text):
        import numpy as np
        from xxhash import xxh3_64_intdigest

        for offset, data, ranks, chosen, first, end in _stretches(text, length, repeated.value):
            seen = memoryview(data)
            whole = [xxh3_64_intdigest(seen[a:b + length - 1]) for a, b in zip(first.tolist(), end.tolist())]
            at = chosen[first]
            yield (ranks[at], ranks[at + SEED], np.array(whole, np.uint64), np.full(len(at), key), first + offset, end - first)

    return work


def _place(key: int, at):
    import numpy as np

    return _pair(np.full(len(at), key).view(np.uint64), at.view(np.uint64))


def _strings(length: int, repeated, unsettled):
    """Round 3: the pairs of ranks of all strings in stretches that are not settled."""
    def work(key, text):
        import numpy as np

        if not _open(unsettled.value, np.array([key]).view(np.uint64))[0]:
            return
        for offset, data, ranks, _, first, end in _stretches(text, length, repeated.value):
            left = _open(unsettled.value, _place(key, first + offset))
            if left.any():
                at = np.concatenate([np.arange(a, b) for a, b in zip(first[left].tolist(), end[left].tolist())])
                double = _pair(ranks[:-SEED], ranks[SEED:])
                yield double[at], double[at + length - 2 * SEED], np.full(len(at), key), at + offset

    return work


def _neighbours(rows: DataFrame, keys: list, schema: str, judge) -> DataFrame:
    """Sort ``rows`` and tell each one's neighbours apart.

    ``judge(columns, before, after)`` gets arrays of all columns and, for every
    depth of ``keys``, whether the row before or after agrees in the keys so far.  Rows stream
    through, so equal ones take no memory.
    """
    names = rows.columns

    def run(batches):
        import numpy as np
        import pyarrow as pa

        held, told = None, [np.zeros(1, bool) for _ in keys]
        for batch in chain(batches, [None]):
            new = [c.to_numpy() for c in batch.columns] if batch else [np.zeros(0, np.int64) for _ in names]
            if batch and not len(new[0]):
                continue
            columns = [np.concatenate(c) for c in zip(held, new)] if held else new
            if not len(columns[0]):
                return
            same, after = np.ones(len(columns[0]) - 1, bool), []
            for group in keys:
                for k in group:
                    c = columns[names.index(k)]
                    same = same & (c[1:] == c[:-1])
                after.append(same)
            before = [np.concatenate((t, a)) for t, a in zip(told, after)]
            if not batch:  # the last row of all has nothing after it
                after = [np.append(a, False) for a in after]
            else:
                held, told = [c[-1:] for c in columns], [b[-1:] for b in before]
                columns, before = [c[:-1] for c in columns], [b[:-1] for b in before]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in judge(dict(zip(names, columns)), before, after)], names=[f.split()[0] for f in schema.split(", ")])

    return rows.repartition(*keys[0]).sortWithinPartitions(*chain(*keys)).mapInArrow(run, schema)


def find_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(_key, start, end)``: byte ranges of the texts, overlapping ones too, whose strings of ``length`` bytes all start somewhere else as well.

    ``docs`` has a number ``_key`` per document, and ``text``.
    """
    seeds = _scan(docs, "rank long", _seeds(length)).groupBy("rank").count().where("count > 1")
    repeated = bit_table(seeds.select("rank"))

    def settle(c, before, after):
        twin = before[1] | after[1]
        partly = (before[0] & ~before[1]) | (after[0] & ~after[1])
        kept = twin | partly
        return [c[k][kept] for k in ("_key", "start", "strings")] + [twin[kept], partly[kept]]

    pairs = _scan(docs, "a long, b long, whole long, _key long, start long, strings long", _pairs(length, repeated))
    stretches = stored(_neighbours(pairs, [["a", "b"], ["whole"]], "_key long, start long, strings long, twin boolean, partly boolean",
                                   settle), "stretches")
    partly = stretches.where("partly")
    places = partly.select("_key", "start").mapInArrow(_placed, "place long")
    unsettled = bit_table(places.union(partly.select("_key").distinct()))

    def equal(c, before, after):
        twin = before[0] | after[0]
        return [c["_key"][twin], c["start"][twin]]

    strings = _scan(docs, "a long, b long, _key long, start long", _strings(length, repeated, unsettled))
    single = _neighbours(strings, [["a", "b"]], "_key long, start long", equal)
    runs = _runs(single.withColumn("part", F.shiftright("start", 16)))
    settled = stretches.where("twin").select("_key", "start", F.col("start") + F.col("strings"))
    return settled.union(runs).toDF("_key", "start", "end").select("_key", "start", (F.col("end") + length - 1).alias("end"))


def _placed(batches):
    """The number of each place, as the last round looks it up."""
    import numpy as np
    import pyarrow as pa

    for b in batches:
        place = _pair(b.column(0).to_numpy().view(np.uint64), b.column(1).to_numpy().view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(place.view(np.int64))], names=["place"])


def _runs(starts: DataFrame) -> DataFrame:
    """Runs of consecutive ``start`` values per document and part of it, as ``(_key, start, end)``."""
    def run(batches):
        import numpy as np
        import pyarrow as pa

        for b in batches:
            key, start = (c.to_numpy() for c in b.columns[:2])
            edge = np.flatnonzero((key[1:] != key[:-1]) | (start[1:] > start[:-1] + 1)) + 1
            first, last = np.concatenate(([0], edge)), np.concatenate((edge - 1, [len(key) - 1]))
            if len(key):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (key[first], start[first], start[last] + 1)], names=["_key", "start", "end"])

    return (starts.select("_key", "start", "part").repartition("_key", "part").sortWithinPartitions("_key", "start")
            .mapInArrow(run, "_key long, start long, end long"))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with ``kept``, the text's UTF-8 bytes without any that lie in a string of ``length`` bytes found twice, and ``removed``.

    ``removed`` lists the byte ranges taken out.  All copies of a passage go, also those in one text; strings never reach from one
    document into the next.  Cuts may fall inside a character, hence bytes.  NULL
    counts as the empty text, a text shorter than ``length`` stays whole, and a document listed twice counts as two.  Own columns
    named ``kept`` or ``removed`` are replaced.  ``length`` is at least 128.  Documents are told apart by a 64-bit hash of ``doc_id`` and text.
    """
    if length < 2 * SEED:
        raise ValueError(f"length must be {2 * SEED} at least")
    docs = docs.drop("kept", "removed")
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    ranges = find_repeats(keyed.select("_key", "text"), length).groupBy("_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_ranges"))
    cut = F.udf(_cut, "kept binary, removed array<struct<start: long, end: long>>", useArrow=True)
    joined = keyed.join(ranges, "_key", "left").withColumn("_cut", cut("text", "_ranges"))
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], "_cut.kept", "_cut.removed")


def _cut(text: str | None, ranges: list | None) -> tuple:
    """The bytes of ``text`` outside the sorted ``ranges``, and the ranges with overlapping and touching ones joined."""
    data, kept, removed = (text or "").encode("utf-8", "surrogatepass"), [], []
    for start, end in ranges or []:
        if removed and start <= removed[-1][1]:
            removed[-1][1] = max(removed[-1][1], end)
        else:
            removed.append([start, end])
    at = 0
    for start, end in removed:
        kept.append(data[at:start])
        at = end
    return b"".join([*kept, data[at:]]), [tuple(r) for r in removed]
