import random

from ledgerlake.llm import quality_model


def made_up(rnd, good):
    """Invented prose; the bad kind shouts or repeats one word."""
    words = ["".join(rnd.choice("aeioumnrst") for _ in range(rnd.randint(2, 7))) for _ in range(rnd.randint(15, 120))]
    if good:
        return " ".join(words).capitalize() + "."
    return " ".join(w.upper() + "!!" for w in words) if rnd.random() < 0.5 else " ".join([words[0]] * 40)


def test_held_out_accuracy_and_defined_scores(spark, make_docs):
    rnd = random.Random(5)
    truth = {i: int(rnd.random() < 0.7) for i in range(600)}
    docs = make_docs([(i, made_up(rnd, good)) for i, good in truth.items()] + [(1000, None), (1001, "")])
    labels = spark.createDataFrame([(i, q) for i, q in truth.items() if i < 400] + [(5000, 1), (1, None)], "doc_id long, quality int")
    model = quality_model.fit(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality_model.score(docs, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 602
    right = sum((scores[i] >= 0.7) == bool(truth[i]) for i in range(400, 600))
    assert right >= 195
    kept = quality_model.keep_good(docs, model)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.7}


def test_without_both_classes_every_text_gets_the_same_score(spark, make_docs):
    docs = make_docs([(1, "some words"), (2, None)])
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for table, want in ((labels, 1.0), (labels.limit(0), 1.0), (labels.selectExpr("doc_id", "0 AS quality"), 0.0)):
        assert {r["score"] for r in quality_model.score(docs, quality_model.fit(docs, table)).collect()} == {want}
    assert quality_model.score(docs.limit(0), {"constant": 1.0}).count() == 0
