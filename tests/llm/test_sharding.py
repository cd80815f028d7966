import random

from pyspark.sql import functions as F

from ledgerlake.llm import sharding


def test_copies_stay_together_and_slots_have_no_gaps(make_docs):
    rnd = random.Random(7)
    texts = ["x" * rnd.randint(0, 400) + str(rnd.randint(0, 400)) for _ in range(700)] + ["é" * 5000] * 8 + [None, ""]
    rows = list(enumerate(texts)) + [(None, "unnamed"), (3, texts[3]), (3, texts[3])]
    docs = make_docs(rows).withColumn("key", F.lit("own"))
    placed = sharding.assign_shards(docs, shards=4)
    assert placed.columns == [*docs.columns, "size", "shard", "slot"]
    out = placed.collect()
    assert len(out) == len(rows) and {r["key"] for r in out} == {"own"}
    home, load = {}, [0] * 4
    for r in out:
        assert home.setdefault(r["text"] or "", r["shard"]) == r["shard"]
        assert r["size"] == len((r["text"] or "").encode()) + 1
        load[r["shard"]] += r["size"]
    for shard in range(4):
        assert sorted(r["slot"] for r in out if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in out)))
    # The group of long copies fills a shard more than the others; those are level.
    assert sorted(load)[2] - sorted(load)[0] < 500
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_largest_first_to_the_least_loaded():
    sizes = [(("a",), 7), (("b",), 6), (("c",), 5), (("d",), 4), (("e",), 3)]
    assert sharding.schedule(sizes, 2) == [("a", 0), ("b", 1), ("c", 1), ("d", 0), ("e", 0)]


def test_shuffled_slots_spread_copies(make_docs):
    docs = make_docs([(i, f"text {i % 200}") for i in range(600)])
    rows = sharding.assign_shards(docs, shards=2, seed=3).orderBy("shard", "slot").collect()
    for shard in (0, 1):
        own = [r for r in rows if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert [r["doc_id"] for r in own] != sorted(r["doc_id"] for r in own)
        assert sum(a["text"] == b["text"] for a, b in zip(own, own[1:])) < len(own) / 20
