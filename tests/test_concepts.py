"""Concept matching on made-up definitions."""

import random
import re

from ledgerlake.operators.concepts import match_custom_concepts

SCHEMA = "dataset string, tag string, version string, custom string, tlabel string, doc string, line_no long"


def brute_force(rows):
    first = {}
    for r in sorted(rows, key=lambda r: r[6]):
        first.setdefault(r[:3], r)
    words = {k: {w.lower() for w in re.findall(r"[^\W_]+", f"{r[4]} {r[5] or ''}")} for k, r in first.items()}
    result = {}
    for key, r in first.items():
        if r[3] != "1":
            continue
        options = [(-len(words[key] & words[o]) / len(words[key] | words[o]), o[1], o[2]) for o, s in first.items()
                   if s[3] == "0" and o[0] == key[0] and words[key] & words[o]]
        similarity, tag, version = min(options, default=(0.0, None, None))
        result[key] = (tag, version, -similarity or 0.0)
    return result


def test_best_matches_equal_brute_force(spark):
    rnd = random.Random(8)
    vocabulary = ["Total", "ASSETS", "of", "the", "é1", "debt", "tax", "cash", "net"] + [f"w{i}" for i in range(40)]
    text = lambda n: rnd.choice([" ", ", ", "-"]).join(rnd.choice(vocabulary[:rnd.choice([5, 12, 49])]) for _ in range(rnd.randrange(n)))
    rows = []
    for n in range(400):
        custom = rnd.choice("0011x")
        rows.append((f"d{n % 2}", f"T{rnd.randrange(200)}", f"v{custom}", custom, text(6), rnd.choice([None, text(20)]), n))
    rows += [("d0", "Alone", "f1", "1", "nothing-alike", None, 900), ("d0", "Empty", "f1", "1", "", None, 901), ("d3", "Own", "f1", "1", "cash", None, 902)]
    got = {(r.dataset, r.tag, r.version): (r.standard_tag, r.standard_version, r.similarity)
           for r in match_custom_concepts(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert got == brute_force(rows)
    assert match_custom_concepts(spark.createDataFrame([], SCHEMA)).count() == 0
