"""Line deduplication with an edit join, in SQL expressions only.

Equal lines are told by their keys.  Copied lines mostly differ by a changed word, so longer
lines may differ by more characters (``CHANGES``).  To find pairs within ``n`` changes,
``n + 1`` segments are cut from each line, half of them counted from its start
and half from its end: whatever the changes are, one segment is left whole, with no more
changes on its outer side than there are segments.  Each line then looks up those of its
own substrings that could be such a segment of a line that is not longer.  A candidate's
letter counts must be close too, which keeps lines that differ by more from pairing up by
the thousand; the rest is verified with a banded edit distance.  Only the texts of
such candidates are shuffled; of all other lines only keys and counts are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.texts import pack, stored, text_key, unpack

#: Changes allowed between two lines, by the characters that the shorter one has at least.
CHANGES = {20: 1, 40: 4, 60: 6, 160: 8}
#: Lines of these lengths and more get longer segments, which fewer other lines share.
STEPS = (20, 30, 40, 50, 60, 80, 110, 160, 230, 320, 450, 640, 1000, 2000)
#: Characters that the compared part of a segment has at least, if the segment has them, and those that may be left out before it.
PART = 14
#: Lines with so many copies are compared once.  Others are compared in each copy, which saves shuffling all texts to drop copies.
COPIES = 100
#: Log2 of the bits that say which segments exist: 8 MB, in at most ``2 ** (BITS - 6)`` rows.
BITS = 26
#: Letters counted per line; one change adds one to one count at most, and takes one from one at most.
LETTERS = ("e", "a", "n", "t", "i", "o", "r", " ")


def line_table(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, pos, line, place)`` for all lines that are not blank.

    ``place`` orders all lines by ``doc_id``, NULL last, then by position.
    """
    lines = docs.select("doc_id", text_key().alias("text_key"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    document = F.coalesce("doc_id", F.lit(2**63 - 1)).cast("decimal(19,0)")
    return lines.where(F.btrim("line", F.lit(" \t\n\x0b\f\r")) != "").withColumn(
        "place", (document * F.lit(2**31).cast("decimal(10,0)") + F.col("pos")).cast("decimal(30,0)"))


def letter_counts(line: str = "line") -> Column:
    """The counts of ``LETTERS`` in a line, up to 255 and 8 bits each, in one number."""
    # The letters take one byte each, so bytes count them without a walk over the characters.
    without = lambda letter: F.octet_length(F.replace(F.col(line), F.lit(letter), F.lit("")))
    count = lambda letter: F.least(F.octet_length(line) - without(letter), F.lit(0xFF)).cast("long")
    return reduce(Column.bitwiseOR, (F.shiftleft(count(letter), 8 * i) for i, letter in enumerate(LETTERS)))


def _levels(edits: int | None) -> list[tuple[int, int, int]]:
    """``(least, below, changes)``: the changes allowed for lines of ``least`` to ``below - 1`` characters."""
    allowed = lambda size: CHANGES[max(n for n in CHANGES if n <= size)] if edits is None else edits
    return [(least, below, allowed(least)) for least, below in zip(STEPS, (*STEPS[1:], 2**30))]


def _segments(changes: int, shifted: bool) -> Column:
    """A level's segments: their number, the end they are counted from, the segments outside and the shifts to look at."""
    struct = lambda **values: F.struct(*[F.lit(v).alias(n) for n, v in values.items()])
    segments = []
    for number in range(changes + 1):
        from_end = number > changes // 2
        outside = changes - number if from_end else number
        shifts = F.array(*map(F.lit, range(-outside, outside + 1))) if shifted else F.array(F.lit(0))
        segments.append(F.struct(*[F.lit(v).alias(n) for n, v in (("number", number), ("from_end", from_end), ("outside", outside))],
                                 shifts.alias("shifts")))
    return F.array(*segments)


def _entries(lines: DataFrame, edits: int | None, shifted: bool) -> DataFrame:
    """``lines`` with ``changes`` and ``entry``: a row for each segment, and if ``shifted`` for each place where another line's may be.

    ``changes`` is -1 in the rows that only look for other lines' segments.  An entry stands for the part of a segment behind
    its first blank, if that is near enough to the start.  Places next to each other mostly share that part, and then one row.
    """
    cut = lambda width: min(max(width - PART, 0), PART)
    levels = F.array(*[
        F.struct(F.lit(least).alias("least"), F.lit(below).alias("below"), F.lit(below + changes * shifted).alias("end"),
                 F.lit(changes).alias("changes"), F.lit(least // (changes + 1)).alias("width"),
                 F.lit(cut(least // (changes + 1))).alias("cut"), _segments(changes, shifted).alias("segments"))
        for least, below, changes in _levels(edits)])
    width, cut, outside, shift = F.col("level.width"), F.col("level.cut"), F.col("segment.outside"), F.col("shift")
    # One blank before the line, so that each place has a character before it.
    near = (lines.select("key", "size", "letters", F.concat(F.lit(" "), "line").alias("line"))
            .select("*", F.explode(levels).alias("level")).where("size >= level.least AND size < level.end")
            .select("*", F.explode("level.segments").alias("segment"))
            .withColumn("place", F.when(F.col("segment.from_end"), F.col("size") - (outside + 1) * width).otherwise(outside * width))
            .withColumn("first", F.greatest(F.col("place") - outside, F.lit(0)))
            .select("key", "size", "letters", "level", "segment", "place", "first",
                    F.substring("line", F.col("first") + 1, width + 2 * outside + 1).alias("around"))
            .select("*", F.explode("segment.shifts").alias("shift")))
    start = F.col("place") + shift
    at = start - F.col("first") + 2
    blank = lambda since: F.instr(F.substring("around", since, cut), " ")
    same_as_nearer = (shift != 0) & (blank(at - (shift > 0).cast("int")) > 1)
    return near.where((start >= 0) & (start + width <= F.col("size")) & ~same_as_nearer).select(
        "key", "size", "letters",
        F.when((shift == 0) & (F.col("size") < F.col("level.below")), F.col("level.changes")).otherwise(-1).alias("changes"),
        F.xxhash64("level.least", "segment.number", F.substring("around", at + blank(at), width - cut)).alias("entry"))


def _listed(rows: DataFrame, listed: DataFrame, column: str) -> DataFrame:
    """``rows`` without values of ``column`` that ``listed`` doesn't have, found by a bit table of fixed size.

    It may let some others through, which a join then drops.
    """
    at = F.col(column).bitwiseAND(F.lit(2**BITS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int"))
    table = listed.groupBy(F.shiftright(at, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    near = rows.withColumns({"word": F.shiftright(at, 6), "bit": bit}).join(F.broadcast(table), "word")
    return near.where(F.col("bits").bitwiseAND(F.col("bit")) != 0).drop("word", "bit", "bits")


def _distance(a: str, b: str, most: str) -> Column:
    """The edit distance of two texts, -1 if it is over ``most``.  Equal starts and ends, in eighths of the text, are left out first."""
    size = F.least(F.length(a), F.length(b))
    part = lambda eighths: F.floor(size * eighths / 8).cast("int")
    equal = lambda end: F.coalesce(*[F.when(end(F.col(a), part(i)) == end(F.col(b), part(i)), part(i)) for i in range(7, 0, -1)], F.lit(0))
    start = equal(F.left)
    end = F.least(equal(F.right), size - start)
    rest = lambda text: F.substring(text, start + 1, F.length(text) - start - end)
    return F.call_function("levenshtein", rest(a), rest(b), F.col(most))


def close_lines(lines: DataFrame, edits: int | None = None) -> DataFrame:
    """Links ``(a, b)`` between different lines that few changes turn into each other: ``edits``, or by length as in ``CHANGES``.

    ``lines`` has the columns ``key``, ``line``, ``size``, its characters, and ``letters``, its :func:`letter_counts`.
    Lines may repeat.  Those under ``STEPS[0]`` characters have no links, since one change can give them another meaning.
    """
    entries = _listed(_entries(lines, edits, True), _entries(lines, edits, False), "entry")
    side = lambda key, size, letters, changes: entries.select(
        "entry", F.col("key").alias(key), F.col("size").alias(size), F.col("letters").alias(letters), F.col("changes").alias(changes))
    count = lambda side, i: F.shiftrightunsigned(side, 8 * i).bitwiseAND(F.lit(0xFF).cast("long"))
    more = lambda x, y: sum((F.greatest(count(x, i) - count(y, i), F.lit(0)) for i in range(len(LETTERS))), F.lit(0))
    ordered = (F.col("size_a") < F.col("size_b")) | (F.col("size_a") == F.col("size_b")) & (F.col("a") < F.col("b"))
    # The first test holds for all segments.  With it both sides have the same columns, all renamed, so one shuffle serves both.
    alike = ((F.col("other") <= F.col("most")) & ordered & (F.col("size_b") - F.col("size_a") <= F.col("most"))
             & (more("x", "y") <= F.col("most")) & (more("y", "x") <= F.col("most")))
    pairs = stored(side("a", "size_a", "x", "most").join(side("b", "size_b", "y", "other"), "entry").where(alike)
                   .select("a", "b", "most").distinct(), "line-pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("key"))
    texts = _listed(lines.select("key", "line"), paired, "key").distinct()
    text = lambda side: texts.select(F.col("key").alias(side), F.col("line").alias(f"line_{side}"))
    both = pairs.join(text("a"), "a").join(text("b"), "b")
    return both.where(_distance("line_a", "line_b", "most") >= 0).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def repeated_lines(docs: DataFrame, edits: int | None = None) -> DataFrame:
    """``(doc_id, text_key, repeated)``: positions of lines that repeat an earlier line, up to a few changes.

    The changes are ``edits``, or grow with the line as in ``CHANGES``.
    Earlier means a smaller ``doc_id``, or the same one and a smaller position.
    Lines linked over others count as repeats of the first.  Documents without repeats have no row.
    """
    places = line_table(docs).withColumn("key", F.xxhash64("line"))
    distinct = stored(places.groupBy("key").agg(F.min("place").alias("place"), F.count(F.lit(1)).alias("n")), "distinct-lines")
    # Of lines with many copies only the first one is compared.
    frequent = distinct.where(F.col("n") >= COPIES).select("key", F.col("place").alias("first"))
    lines = (places.select("key", "line", "place").join(F.broadcast(frequent), "key", "left").where("first IS NULL OR place = first")
             .select("key", "line", F.length("line").alias("size"), letter_counts().alias("letters")))
    groups = connected_components(close_lines(lines, edits)).withColumnRenamed("node", "key")
    known = stored(distinct.join(groups, "key", "left").where("n > 1 OR component IS NOT NULL"), "repeated-lines")
    firsts = known.where("component IS NOT NULL").groupBy("component").agg(F.min("place").alias("first"))
    repeats = known.join(firsts, "component", "left").select("key", F.coalesce("first", known["place"]).alias("first"))
    return (_listed(places.drop("line"), known, "key").join(repeats, "key").where("place > first").groupBy("doc_id", "text_key")
            .agg(F.array_sort(F.collect_set("pos")).alias("repeated")))


def drop_repeated_lines(docs: DataFrame, edits: int | None = None) -> DataFrame:
    """``docs`` without lines that repeat an earlier line anywhere in the table.

    NULL and empty texts, blank lines and the order of lines stay.  Repeated rows
    (equal ``doc_id`` and text) are treated alike.
    """
    found = repeated_lines(docs, edits).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "repeated")
    packed = pack(docs, "doc_id", "text")
    joined = packed.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key() == F.col("_key")), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("repeated", i)), "\n")
    return unpack(joined.withColumn("text", F.when(F.col("repeated").isNull(), F.col("text")).otherwise(kept)),
                  docs, "doc_id", "text")
