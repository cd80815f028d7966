"""Name suggestions against a comparison of every text with every name."""

import random

from ledgerlake.operators import suggestions


def runs(text):
    text = " ".join(text.lower().split())
    return {text[i:i + 3] for i in range(len(text) - 2)}


def test_equals_comparing_all_names(spark):
    rnd = random.Random(4)
    words = ["acme", "nord", "north", "bank", "of", "the", "inc", "corp", "100%", "a_b", "é", "steel", "steelworks", "x"]
    names = sorted({" ".join(rnd.choices(words, k=rnd.randint(1, 4))).title() for _ in range(300)} | {"ACME  Bank", "acme bank"})
    texts = sorted({" ".join(rnd.choices(words, k=rnd.randint(1, 3))) for _ in range(60)} | {"zq", "", "inc", "qqq acme", "zzzzz"})
    expected = set()
    for text in texts:
        pieces = runs(text)
        shared = [(-len(pieces & runs(n)), len(runs(n)), n.encode(), n) for n in names if pieces & runs(n)]
        expected |= {(text, i + 1, row[3], -row[0] / len(pieces)) for i, row in enumerate(sorted(shared)[:5])}
    found = suggestions.similar_names(spark.createDataFrame([(t,) for t in texts], "text string"),
                                      spark.createDataFrame([(n,) for n in names], "name string"))
    assert {tuple(r) for r in found.select("text", "rank", "name", "similarity").collect()} == expected
