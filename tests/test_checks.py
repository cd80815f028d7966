from datetime import date
from ledgerlake.plans import jobs


def _main(spark, rows):
    return spark.createDataFrame(rows, "dataset string, main_id bigint, adsh string, enddate date")


def _child(spark, rows):
    return spark.createDataFrame(rows, "dataset string, item_id bigint, main_id bigint")


def test_summary_tests_only_changed_datasets_again(spark, scratch):
    day = date(2016, 1, 1)
    facts = spark.createDataFrame([], "dataset string, statement string, item_id bigint, main_id bigint")

    def failures(rows, datasets):
        jobs.update_check_summary(_main(spark, rows), facts, scratch, datasets)
        return {r.test_name: r.failures for r in spark.read.parquet(f"{scratch}/check_summary").collect() if r.failures}

    assert failures([("d", 1, "a", day)], ["d"]) == {}
    assert failures([("d", 1, "a", None), ("e", 1, "a", day), ("e", 1, "b", None)], ["d", "e"]) == {"main_unique": 1, "enddate_valid": 2}
    # "e" is mended; "d" is not tested again, so its stored failure stays.
    assert failures([("d", 1, "a", day), ("e", 1, "a", day)], ["e"]) == {"enddate_valid": 1}
    assert failures([("e", 1, "a", day)], ["d", "e"]) == {}
