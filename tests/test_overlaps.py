"""All pairs of rows meet in tiles of bounded size."""

from ledgerlake.operators import overlaps


def test_each_pair_of_a_group_meets_once_in_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "BLOCK", 20)
    left = spark.createDataFrame([(f"g{n % 2}", f"l{n}") for n in range(200)], "g string, a string")
    right = spark.createDataFrame([(f"g{n % 3}", f"r{n}") for n in range(150)], "g string, b string")

    def pairs(a, b):
        return a[["g", "a"]].merge(b[["g", "b"]], on="g").assign(size=max(len(a), len(b)))

    rows = overlaps.compare_tiles(left, right, ["g"], pairs, "g string, a string, b string, size int").collect()
    assert len(rows) == len({(r.a, r.b) for r in rows}) == 2 * 100 * 50
    assert max(r.size for r in rows) < 50


def test_common_elements_are_counted():
    counts = overlaps.common_elements([{"a", "b"}, {"x"}, set()], [{"a"}, {"b", "a"}, set()])
    assert [list(c) for c in counts] == [[1, 2, 0], [0, 0, 0], [0, 0, 0]]
    assert [list(c) for c in overlaps.common_elements([{"a"}], [])] == [[]]
