import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import line_dedup
from ledgerlake.session import checkpoint_dir


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_links_equal_all_pairs_within_the_distance(spark, edits):
    rnd = random.Random(12)
    lines = set()
    for _ in range(25):
        line = [rnd.choice("aenobé ") for _ in range(rnd.choice([20, 21, 22, 33]))]
        for _ in range(6):
            lines.add("".join(line))
            at, kind = rnd.randrange(len(line)), rnd.randrange(3)
            line[at:at + (kind != 0)] = [] if kind == 1 else [rnd.choice("xies")]
    lines = sorted(x for x in lines if len(x) >= 20)
    table = spark.createDataFrame(list(enumerate(lines)), "key long, line string").select(
        "*", F.length("line").alias("size"), line_dedup.letter_counts().alias("letters"))
    got = {(r["a"], r["b"]) for r in line_dedup.close_lines(table, edits).collect()}
    assert got == {(i, j) for j in range(len(lines)) for i in range(j) if distance(lines[i], lines[j]) <= edits}


def test_longer_lines_may_differ_by_a_word(spark):
    rnd = random.Random(14)
    word = lambda: "".join(rnd.choice("aeinorst") for _ in range(rnd.randint(2, 7)))
    lines = set()
    for size in (25, 38, 41, 57, 62, 78, 108, 157, 163, 228, 330):
        for _ in range(3):
            line = " ".join(word() for _ in range(size))[:size].split(" ")
            for _ in range(5):
                lines.add(" ".join(line))
                at = rnd.randrange(len(line))
                line = [*line[:at], *rnd.choice([[], [word()], [line[at], word()]]), *line[at + 1:]]
    lines = sorted(x for x in lines if len(x) >= 20)
    table = spark.createDataFrame(list(enumerate(lines)), "key long, line string").select(
        "*", F.length("line").alias("size"), line_dedup.letter_counts().alias("letters"))
    got = {(r["a"], r["b"]) for r in line_dedup.close_lines(table).collect()}
    allowed = lambda a, b: next(n for least, n in ((160, 8), (60, 6), (40, 4), (20, 1)) if min(len(a), len(b)) >= least)
    want = {(i, j) for j, b in enumerate(lines) for i, a in enumerate(lines[:j])
            if abs(len(a) - len(b)) <= 8 and distance(a, b) <= allowed(a, b)}
    assert got == want and len(want) > 60


def test_later_copies_go_and_all_else_stays(make_docs):
    line, close = "A line of boilerplate under each page.", "A line of boilerplate under each page!"
    rows = [(1, f"first text\n{line}\nshort\nshort"), (2, f"{close}\nshort\nown words of the second text"), (3, f"{line}\n{line}"),
            (4, None), (5, ""), (None, f"unnamed\n{line}")]
    docs = make_docs(rows).withColumn("repeated", F.lit("own"))
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {
        1: f"first text\n{line}\nshort", 2: "own words of the second text", 3: "", 4: None, 5: "", None: "unnamed"}
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_repeat_only_when_equal(make_docs):
    docs = make_docs([(1, "Home\n \t\n\n今日は晴れです。\nRoom 1"), (2, "Home\n \t\n\n今日は晴れです。\nRoom 2"), (3, "Hose\nRoom 2")])
    assert {r["doc_id"]: r["repeated"] for r in line_dedup.repeated_lines(docs).collect()} == {2: [0, 3], 3: [1]}


def test_texts_of_unlike_lines_are_not_stored(spark, make_docs):
    rnd = random.Random(15)
    text = lambda: "".join(rnd.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(3000))
    docs = make_docs([(i, f"{text()}\n{text()}\nA line that all of the pages have.") for i in range(100)])
    folder = Path(urlparse(checkpoint_dir(spark)).path)
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    before = size()
    assert {r["doc_id"]: r["repeated"] for r in line_dedup.repeated_lines(docs).collect()} == {i: [2] for i in range(1, 100)}
    assert size() - before < 100_000


def test_lines_with_many_copies_link_to_close_ones(make_docs):
    copies = line_dedup.COPIES + 5
    docs = make_docs([(0, "A line of boilerplate under each page!"), *((i, "A line of boilerplate under each page.") for i in range(1, copies))])
    assert {r["doc_id"]: r["repeated"] for r in line_dedup.repeated_lines(docs).collect()} == {i: [0] for i in range(1, copies)}
