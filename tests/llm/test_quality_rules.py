import math
import random
import re

from pyspark.sql import functions as F

from ledgerlake.llm import quality_rules


def brute(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside))


def test_measures_match_brute_force(make_docs):
    rnd = random.Random(8)
    pieces = ["a", "b", "c\n", "é\t", "#x", "\n", "\x0b", "d|", " ", "😀"]
    texts = [None, "", " \n ", "a b c d e", "a b c d e a b c d e", "x " * 30, "one\n\none\r\none\r\n"]
    texts += [" ".join(rnd.choice(pieces) for _ in range(rnd.choice([5, 20, 70]))) for _ in range(60)]
    rows = list(enumerate(texts))
    out = quality_rules.measure_texts(make_docs(rows)).collect()
    assert {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in out} == {
        i: brute(t) for i, t in rows}


def test_binomial_bound_is_exact(spark):
    cases = [(0, 10), (3, 40), (12, 900), (0, 200000), (900, 100000)]
    table = spark.createDataFrame(cases, "k long, n long")
    got = {(r["k"], r["n"]): r["p"] for r in table.withColumn("p", quality_rules.binomial_cdf(F.col("k"), F.col("n"), 0.01)).collect()}
    for k, n in cases:
        log = lambda i: math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.01) + (n - i) * math.log(0.99)
        assert math.isclose(got[k, n], math.fsum(math.exp(log(i)) for i in range(k + 1)), rel_tol=1e-6, abs_tol=1e-300)


def test_cutoffs_need_proof_in_their_own_stratum(spark, make_docs):
    rnd = random.Random(9)
    word = lambda: "".join(rnd.choice("abcdefg") for _ in range(5))
    clean = lambda: " ".join(word() for _ in range(12))
    noisy = lambda: " ".join(word() + "##" for _ in range(12))
    rows = [(i, clean(), "large") for i in range(1500)] + [(2000 + i, noisy(), "large") for i in range(50)]
    rows += [(3000 + i, clean(), "small") for i in range(30)] + [(4000 + i, noisy(), "small") for i in range(30)]
    rows += [(5000, None, "large"), (5001, "", None), (5002, "too short", None)]
    docs = make_docs(rows).withColumn("kept", F.lit("own"))
    labels = spark.createDataFrame([(r[0], int(r[0] < 2000 or 3000 <= r[0] < 4000)) for r in rows[:-3]] + [(1, 0), (None, 1)],
                                   "doc_id long, quality int")
    kept = quality_rules.keep_by_rules(docs, labels, stratum="source")
    assert kept.columns == docs.columns
    # Noise is dropped where 1,500 clean documents prove the cutoff safe, and stays where 30 can't.
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in rows if r[0] < 2000 or 3000 <= r[0] < 5000}
    assert quality_rules.keep_by_rules(docs.limit(0), labels).count() == 0
