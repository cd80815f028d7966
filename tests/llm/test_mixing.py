import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import mixing


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, stop sources at their limit, share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    fixed = {}
    while True:
        free = [s for s in names if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        shares = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s: most * sizes[s] for s in free if shares[s] > most * sizes[s] + 1e-9}
        if not above:
            return fixed | shares
        fixed |= above


@pytest.fixture()
def rows():
    rnd = random.Random(6)
    rows = [(i, " ".join(["w"] * rnd.randint(0, 60)), rnd.choice(["big"] * 12 + ["b", "é", "z", None, "tiny"])) for i in range(900)]
    return rows + [(2000, None, "big"), (2001, "", "silent"), (2002, "only one", "zz")]


def test_targets_are_met_by_whole_documents(make_docs, rows):
    mixed = mixing.mix_sources(make_docs(rows).withColumn("draws", F.lit(0)))
    taken, sizes, source_of = Counter(), defaultdict(int), {}
    for i, text, source in rows:
        sizes[source] += len((text or "").split())
        source_of[i] = source
    copies = Counter()
    for r in mixed.collect():
        taken[r["source"]] += len((r["text"] or "").split())
        copies[r["doc_id"]] += 1
    targets = expected_targets(sizes)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 15, (source, taken[source], target)
    assert max(copies.values()) <= 3
    again = mixing.mix_sources(make_docs(rows[::-1]))
    assert Counter(r["doc_id"] for r in again.collect()) == copies
    assert mixing.mix_sources(make_docs(rows).limit(0)).count() == 0


def test_blocks_are_split_exactly_and_fairly(spark, make_docs, rows, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 200)
    mixed = mixing.mix_sources(make_docs(rows), shards=5)
    words = Counter()
    for r in mixed.collect():
        words[r["mix_shard"]] += len((r["text"] or "").split())
    assert set(words) == set(range(5))

    quotas = spark.createDataFrame([([7, 0, 400, 33],)], "quotas array<long>")
    runs = [sorted((r["shard"], r["quotas"]) for r in mixing.split_quotas(quotas, 5, seed).collect()) for seed in range(30)]
    for run in runs:
        assert [sum(q[i] for _, q in run) for i in range(4)] == [7, 0, 400, 33]
        assert {sum(q) for _, q in run} == {88}
    # Each shard holds a fifth of a source's blocks on average.
    mean = sum(run[2][1][3] for run in runs) / len(runs)
    assert 5 < mean < 8.2 and len({run[2][1][3] for run in runs}) > 3
