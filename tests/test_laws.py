"""Laws that hold on any input: partitions of rows, round trips and partition independence."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import warehouse
from ledgerlake.plans.convert import convert
from ledgerlake.sources.tables import RawTables, read_raw_tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return read_raw_tables(spark, data_dir("odd"))


def test_accepted_and_rejected_partition_the_filings(odd):
    conv = convert(odd)
    accepted = {(r.dataset, r.adsh) for r in conv.headers.select("dataset", "adsh").collect()}
    rejected = {(r.dataset, r.adsh) for r in conv.rejected.select("dataset", "adsh").collect()}
    filings = {(r.dataset, r.adsh) for r in odd.submissions.select("dataset", "adsh").distinct().collect()}
    assert not accepted & rejected and accepted | rejected == filings


def test_items_and_dropped_partition_the_fact_lines(odd):
    conv = convert(odd)
    kept = [r.line_no for r in conv.items.select("line_no").collect()]
    dropped = [r.line_no for r in conv.dropped.select("line_no").collect()]
    assert len(kept) == len(set(kept))  # lookups never multiply a fact
    assert sorted(kept + dropped) == sorted(r.line_no for r in odd.num_facts.select("line_no").collect())


def test_nested_arrays_hold_exactly_the_items(odd):
    conv = convert(odd)
    exploded = None
    for s in ("bs", "cf", "ic"):
        part = conv.nested.select("dataset", "adsh", F.lit(s).alias("statement"), F.explode(s).alias("i"))
        exploded = part if exploded is None else exploded.unionByName(part)
    from_arrays = exploded.select("dataset", "adsh", "statement", "i.concept", "i.info", "i.label", "i.unit", "i.value")
    from_items = conv.items.select("dataset", "adsh", "statement", "concept", "info", "label", "unit", "value")
    assert from_arrays.exceptAll(from_items).count() == 0 and from_items.exceptAll(from_arrays).count() == 0


def test_results_do_not_depend_on_partitioning(odd):
    base = sorted(map(tuple, convert(odd).items.collect()))
    shuffled = RawTables(*(df.repartition(13, F.rand(5)) for df in (odd.submissions, odd.num_facts,
                                                                  odd.presentations, odd.tag_docs, odd.tickers)))
    assert sorted(map(tuple, convert(shuffled).items.collect())) == base


def test_flattened_ids_are_dense_per_dataset(odd):
    conv = convert(odd)
    main, facts = warehouse.statement_tables_from_items(conv.items, conv.headers)
    per = facts.groupBy("dataset", "statement").agg(F.count(F.lit(1)).alias("n"), F.min("item_id").alias("lo"),
                                                    F.max("item_id").alias("hi"),
                                                    F.countDistinct("item_id").alias("d")).collect()
    assert all(r.lo == 1 and r.hi == r.n == r.d for r in per)
    ids = main.groupBy("dataset").agg(F.count(F.lit(1)).alias("n"), F.max("main_id").alias("hi")).collect()
    assert all(r.n == r.hi for r in ids)
