import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.llm import components, simhash


def brute_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(nodes, near):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_groups_match_brute_force(spark, make_docs):
    rnd = random.Random(1)
    vocabulary = ["Alpha", "beta", "ÉTÉ", "x1", "delta"]
    texts = [None, "", " \t", "one", "One\ttwo", "one two", "ÉTÉ été"]
    for _ in range(12):
        words = [rnd.choice(vocabulary) + str(rnd.randint(0, 30)) for _ in range(rnd.choice([5, 300]))]
        texts.append(" ".join(words))
        for _ in range(3):
            words[rnd.randrange(len(words))] = "changed"
            texts.append("\n".join(words))
    texts += texts[:12]
    rows = list(enumerate(texts, 100))
    rnd.shuffle(rows)
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"])
           for r in simhash.group_near_duplicates(make_docs(rows)).collect()}
    prints = {i: brute_fingerprint(t) for i, t in rows}
    roots = brute_components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert got == {i: (prints[i], roots[i]) for i in prints}
    assert len(set(roots.values())) < len(set(texts))


def test_links_connect_every_close_pair_of_fingerprints(spark):
    rnd = random.Random(2)
    prints = set()
    for _ in range(40):
        start = rnd.getrandbits(64)
        for _ in range(6):
            prints.add(start)
            start ^= 1 << rnd.randrange(64) | 1 << rnd.randrange(64)
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    table = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    got = {r["node"]: r["component"] for r in components.connected_components(simhash.links(table)).collect()}
    nodes = [signed(p) for p in prints]
    want = brute_components(nodes, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3)
    alone = {n for n in nodes if list(want.values()).count(want[n]) == 1}
    assert got == {n: want[n] for n in nodes if n not in alone}


def test_tiles_compared_in_strips_keep_all_links():
    # Each fingerprint differs from the next by one bit, and they lie in the two tiles by turns.
    chain = [2**n - 1 for n in range(9)]
    x, y = np.array([chain[i] for i in (8, 0, 4, 2, 6)], np.uint64), np.array([chain[i] for i in (3, 5, 1, 7)], np.uint64)
    for cells in (4, 12, 1000):
        a, b = simhash.spanning_forest(x, y, radius=1, cells=cells)
        pairs = set(zip(a.tolist(), b.tolist()))
        assert set(brute_components(chain, lambda a, b: (a, b) in pairs or (b, a) in pairs).values()) == {0}


def test_components_of_chains_stars_and_loops(spark):
    rnd = random.Random(3)
    chain = list(range(60))
    rnd.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(1000, 1000 + i) for i in range(50)] + [(5, 5), (2001, 2000), (2000, 2001)]
    got = {r["node"]: r["component"]
           for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(60)}, **{1000 + i: 1000 for i in range(50)}, 2000: 2000, 2001: 2000}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_row_of_each_group_stays_with_all_columns(make_docs):
    text = "the same words in every copy of this text"
    rows = [(3, text), (2, text), (2, text), (None, "alone and unnamed"), (None, "another unnamed text"), (9, None), (8, "")]
    docs = make_docs(rows).withColumn("copies", F.lit("kept")).withColumn("fingerprint", F.lit(1))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in kept.collect())) == [
        (0, "alone and unnamed"), (0, "another unnamed text"), (2, text), (8, "")]
    assert {r["copies"] for r in kept.collect()} == {"kept"}
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
