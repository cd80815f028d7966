import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, n=10):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        mine = words_of(item_text)
        size = min(n, len(mine))
        windows = {tuple(mine[i:i + size]) for i in range(len(mine) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), sorted(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [decontaminate.BLOCK_CHARS, 300])
def test_hits_match_brute_force(spark, make_docs, block_chars):
    rnd = random.Random(4)
    pool = ["a", "B", "c3", "É", "straße", "f"]
    some = lambda n: rnd.choice([" ", ", ", "--"]).join(rnd.choice(pool) for _ in range(n))
    items = [(i, some(rnd.choice([3, 9, 10, 11, 25]))) for i in range(12)] + [(2, some(12)), (50, ""), (51, None), (52, "...")]
    rows = [(i, some(rnd.choice([2, 30, 80]))) for i in range(40)] + [(90, None), (91, ""), (92, "?!")]
    rows += [(100 + k, f"{some(5)} {t} {some(5)}") for k, (_, t) in enumerate(items) if t]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["hit_words"], r["hit_items"])
           for r in decontaminate.find_passages(make_docs(rows), table, block_chars=block_chars).collect()}
    assert got == {i: brute(t, items) for i, t in rows}
    assert any(hits for _, hits, _ in got.values())


def test_spans_are_cut_and_documents_dropped(spark, make_docs):
    passage = "One two three, four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = make_docs([(1, f"Before it. {passage.upper()}! After it."), (2, "clean text"), (3, passage), (4, None), (5, "")])
    docs = docs.withColumn("n_words", F.lit("own"))
    cut = decontaminate.decontaminate(docs, items, action="spans")
    assert cut.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {
        1: "Before it. \n! After it.", 2: "clean text", 4: None, 5: ""}
    assert {r["n_words"] for r in cut.collect()} == {"own"}
    assert {r["doc_id"] for r in decontaminate.decontaminate(docs, items, action="documents").collect()} == {2, 4, 5}
    assert decontaminate.decontaminate(docs, items.limit(0)).count() == 5
    assert decontaminate.decontaminate(docs.limit(0), items).count() == 0
