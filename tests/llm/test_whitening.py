import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import whitening


def test_components_are_decorrelated_and_match_numpy(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 40
    values[100:200] = values[0]  # a third of all rows is one vector
    rows = [(i, v.tolist(), "a") for i, v in enumerate(values)]
    rows += [(900, None, "a"), (901, [1.0, None] + [0.0] * 4, "a"), (902, [float("nan")] * 6, "a"), (903, [float("inf")] * 6, "a"),
             (904, [], "a"), (905, [1.0], "a"), (None, values[5].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(3)
    got = whitening.whiten(whitening.usable(table), components=4).collect()
    fit = np.vstack([values, values[5]])
    centred = fit - fit.mean(axis=0)
    spread, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    wanted = centred @ directions[:, ::-1][:, :4] / np.sqrt(spread[::-1][:4])
    found = {r["vec_id"]: np.array(r["whitened"]) for r in got}
    assert len(got) == 301 and set(found) == {*range(300), None}
    signs = np.sign(found[7] * wanted[7])
    assert np.allclose(np.array([found[i] for i in [*range(300), None]]) * signs, wanted, atol=1e-9)
    assert np.allclose(got[0]["explained"], spread[::-1][:4] / spread.sum()) and got[0]["identity_error"] < 1e-9


def test_without_spread_there_are_fewer_components(spark):
    flat = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], "vec_id long, embedding array<double>")
    assert {len(r["whitened"]) for r in whitening.whiten(flat).collect()} == {1}
    assert [r["whitened"] for r in whitening.whiten(flat.where("vec_id = 1")).collect()] == [[]]
    assert whitening.whiten(whitening.usable(flat.limit(0))).count() == 0


def test_integer_sums_are_exact(spark):
    big = spark.range(1000).select(F.array(F.col("id") + 2**52, -F.col("id")).alias("embedding"))
    assert whitening.column_sums(big) == (1000, [1000 * 2**52 + 499500, -499500])
