import random

from pyspark.sql import Window, functions as F

from ledgerlake.operators.sequence import dense_sequence


def test_dense_sequence_matches_row_number_with_a_hot_group(spark):
    rnd = random.Random(7)
    # one group holds most rows, others are small; weights vary
    rows = [("hot", f"k{i:05d}", rnd.randint(0, 5)) for i in range(3000)]
    rows += [(f"g{j}", f"k{i:03d}", rnd.randint(0, 5)) for j in range(20) for i in range(rnd.randint(1, 30))]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "grp string, key string, w long").repartition(9)
    got = dense_sequence(df, ["grp"], ["key"], name="seq", weights={"before": "w"})
    window = Window.partitionBy("grp").orderBy("key")
    expected = df.select("grp", "key", "w", F.row_number().over(window).alias("seq"),
                         F.coalesce(F.sum("w").over(window.rowsBetween(Window.unboundedPreceding, -1)),
                                    F.lit(0)).alias("before"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_dense_sequence_on_empty_input(spark):
    df = spark.createDataFrame([], "grp string, key string")
    assert dense_sequence(df, ["grp"], ["key"]).count() == 0
