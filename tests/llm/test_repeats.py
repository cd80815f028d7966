import random
from collections import Counter

from pyspark.sql import functions as F

from ledgerlake.llm import repeats


def brute_force(texts, length):
    """The bytes left of each text, and how many runs were removed."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    result = []
    for t in texts:
        covered = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                covered[i:i + length] = b"\1" * length
        runs = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        result.append((bytes(b for b, c in zip(t, covered) if not c), runs))
    return result


def check(spark, make_docs, texts, length):
    got = repeats.remove_repeats(make_docs(list(enumerate(texts))), length).orderBy("doc_id").collect()
    assert [(bytes(r["kept"]), len(r["removed"])) for r in got] == brute_force(texts, length)


def prose(rnd, n):
    return "".join(rnd.choice("abcdé fgh\n") for _ in range(n))


def test_equals_brute_force_at_all_overlaps(spark, make_docs):
    rnd = random.Random(3)
    passage, other = prose(rnd, 700), prose(rnd, 210)
    texts = [None, "", " ", "short", "x" * 199, passage, passage, "ab" * 400, other + "!" + other]
    for _ in range(25):
        start = rnd.randrange(300)
        text = prose(rnd, rnd.randrange(200)) + passage[start:start + rnd.randrange(100, 400)] + prose(rnd, rnd.randrange(200))
        texts += [text, text.replace("d", "D", 1)]
    texts += [prose(rnd, 5000) + other]
    check(spark, make_docs, texts, 200)
    check(spark, make_docs, texts, 129)


def test_long_texts_are_read_in_overlapping_pieces(spark, make_docs, monkeypatch):
    monkeypatch.setattr(repeats, "PIECE", 150)
    rnd = random.Random(4)
    passage = prose(rnd, 450)
    check(spark, make_docs, [prose(rnd, 3000) + passage, passage + prose(rnd, 2000), passage[20:] + passage], 200)


def test_repeated_rows_empty_tables_and_own_columns(spark, make_docs):
    docs = make_docs([(1, "once more " * 30), (1, "once more " * 30), (2, "alone")])
    docs = docs.withColumns({"kept": F.lit(1), "_key": F.lit("k"), "start": F.lit(None).cast("int")}).drop("_key")
    got = repeats.remove_repeats(docs)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "start", "kept", "removed"]
    assert sorted((r["doc_id"], bytes(r["kept"])) for r in got.collect()) == [(1, b""), (1, b""), (2, b"alone")]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
