import datetime as dt

import pytest

from ledgerlake.operators import facts, filings, reports, warehouse
from ledgerlake.options import INCOME_PRESET, ConvertOptions
from ledgerlake.plans.convert import convert
from tests.golden import raw_tables

D = dt.date


@pytest.fixture(scope="module")
def golden(spark):
    return raw_tables(spark)


def test_first_ticker_takes_first_line(spark, golden):
    rows = {r.cik: r.symbol for r in filings.first_ticker(golden.tickers).collect()}
    assert rows == {1: "ACME", 2: "BETA", 3: "GAM"}


def test_headers_and_rejections(golden):
    conv = convert(golden)
    heads = {r.adsh: r for r in conv.headers.collect()}
    assert sorted(heads) == ["f1", "f2", "f3"]
    assert (heads["f1"].symbol, heads["f1"].startdate, heads["f1"].enddate) == ("ACME", D(2016, 11, 30), D(2017, 2, 27))
    assert (heads["f2"].secyear, heads["f2"].secquarter, heads["f2"].enddate) == (0, "FY", D(2017, 2, 27))
    assert (heads["f3"].startdate, heads["f3"].enddate, heads["f3"].secyear) == (D(2016, 6, 30), D(2016, 12, 29), 2016)
    assert heads["f1"].name == "ACME CORP"  # the repeated line is ignored
    assert heads["f2"].city is None and heads["f2"].country is None
    rejected = {r.adsh: r.reason for r in conv.rejected.collect()}
    assert rejected == {"f4": "period", "f5": "fiscal_period", "f6": "ticker"}


def test_line_items_follow_lookup_rules(golden):
    items = sorted((r.statement, r.adsh, r.concept, r.info, r.label, r.unit, r.value)
                   for r in convert(golden).items.collect())
    definition = "Everything the company owns or controls on the reporting date"
    assert items == [
        ("bs", "f1", "Assets", "Total 'assets'", definition, "USD", 50),
        ("bs", "f1", "Assets", "Total 'assets'", definition, "USD", 100),
        ("bs", "f2", "Assets", "Assets", definition, "EUR", 1000),
        ("cf", "f1", "Capex", "Equipment", "Cash paid\nCash paid out", "USD", -12),
        ("ic", "f1", "Other", "Other income", None, "USD", 0),
    ]


def test_items_and_dropped_partition_the_facts(golden):
    conv = convert(golden)
    kept = {r.line_no for r in conv.items.collect()}
    dropped = {r.line_no: r.reason for r in conv.dropped.collect()}
    assert not kept & set(dropped)
    assert kept | set(dropped) == {r.line_no for r in golden.num_facts.collect()}
    by_tag = {}
    for r in conv.dropped.join(golden.num_facts.select("line_no", "tag", "value"), "line_no").collect():
        by_tag.setdefault(r.tag, set()).add(r.reason)
    assert by_tag["Cash"] == {"presentation"} and by_tag["Debt"] == {"presentation"}
    assert by_tag["Orphan"] == {"presentation"} and by_tag["Revenue"] == {"statement"}
    assert "value" in by_tag["Assets"] and "filing" in by_tag["Assets"]


def test_documents_keep_empty_arrays(golden):
    docs = {r.adsh: r for r in convert(golden).documents.collect()}
    assert [len(docs["f3"][s]) for s in ("bs", "cf", "ic")] == [0, 0, 0]
    assert [i.value for i in docs["f1"].bs] == [100, 50]  # line order


def test_income_preset_and_per_statement_options(golden):
    preset = {(r.statement, r.concept, r.value) for r in convert(golden, INCOME_PRESET).items.collect()}
    assert ("ic", "Revenue", 30) in preset
    per = convert(golden, ConvertOptions(presentation="per_statement")).items.collect()
    pairs = {(r.statement, r.concept, r.value, r.info) for r in per}
    assert ("bs", "Cash", 7, "Cash") in pairs and ("bs", "Debt", 8, "Debt") in pairs
    assert sum(1 for r in per if r.concept == "Debt") == 1


def test_company_totals_patterns(spark, golden):
    conv = convert(golden)
    main, fact_table = warehouse.statement_tables_from_items(conv.items, conv.headers)

    def totals(fragment, frame_main=main, frame_facts=fact_table):
        out = reports.company_concept_totals(frame_main, frame_facts, 2016, 4, fragment, "bs").collect()
        return sorted((r.concept, r.total_value) for r in out)

    assert totals("ACME") == [("Assets", 150.0)]
    assert totals("A_ME") == [("Assets", 150.0)]
    assert totals("acme") == [] and totals("GAMMA") == []
    with pytest.raises(Exception):
        totals("CORP")
    both = reports.company_concept_totals(main, fact_table, 2016, 4, "CORP", "bs", match="all").collect()
    assert [(r.concept, r.total_value) for r in both] == [("Assets", 1150.0)]
    allmatch = reports.company_totals_all_datasets(main, fact_table, "CORP", "bs").collect()
    assert [(r.concept, r.total_value, r.filings) for r in allmatch] == [("Assets", 1150.0, 2)]
    with pytest.raises(reports.ReportError):
        reports.company_concept_totals(main, fact_table, 2030, 1, "ACME", "bs")
    with pytest.raises(reports.ReportError):
        reports.company_concept_totals(main, fact_table, 2016, 4, "ACME", "xx")


def test_exact_values(golden):
    conv = convert(golden, ConvertOptions(exact_values=True))
    out = reports.company_concept_totals(conv.headers, conv.items, 2016, 4, "ACME", "bs").collect()
    assert [(r.concept, str(r.total_value)) for r in out] == [("Assets", "151.8000")]


def test_statement_tables_equal_document_route(golden):
    conv = convert(golden)
    main, direct = warehouse.statement_tables_from_items(conv.items, conv.headers)
    landing = warehouse.landing_with_offsets(conv.documents)
    via_docs = warehouse.statement_facts(landing)
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, via_docs.collect()))
    assert sorted((r.adsh, r.main_id) for r in main.collect()) == [("f1", 1), ("f2", 2), ("f3", 3)]
    ids = sorted((r.statement, r.item_id, r.main_id, r.value) for r in direct.collect())
    assert ids == [("bs", 1, 1, 100.0), ("bs", 2, 1, 50.0), ("bs", 3, 2, 1000.0), ("cf", 1, 1, -12.0),
                   ("ic", 1, 1, 0.0)]


def test_datasets_are_converted_independently(spark):
    raw = raw_tables(spark, copies=3)
    conv = convert(raw)
    per = conv.items.groupBy("dataset").count().collect()
    assert sorted(r["count"] for r in per) == [5, 5, 5]
    summary = {r.dataset: r for r in conv.dataset_summary().collect()}
    assert all((s.written, s.rejected_period, s.rejected_fiscal_period, s.rejected_ticker, s.filings_read)
               == (3, 1, 1, 1, 6) for s in summary.values())


def test_fact_value_rules(spark):
    # made-up values covering the numeric-text rules
    values = [" 1500 ", "2.5E6", "-12.9", "0.75", "-0", "1e20", "12d", "1,250", "NaN", "Infinity", "NA", "", None]
    df = spark.createDataFrame([(i, "d", "a", "t", "USD", v) for i, v in enumerate(values)],
                               "line_no bigint, dataset string, adsh string, tag string, uom string, value string")
    got = {r.line_no: r.value_long for r in facts.clean_fact_values(df).collect()}
    assert got == {0: 1500, 1: 2500000, 2: -12, 3: 0, 4: 0}


def test_tag_labels_join_in_line_order(spark):
    df = spark.createDataFrame(
        [(3, "d", "T", "second"), (1, "d", "T", "first"), (2, "d", "T", None), (4, "d", "U", None),
         (5, "e", "T", "other dataset")],
        "line_no bigint, dataset string, tag string, doc string")
    got = {(r.dataset, r.tag): r.label for r in facts.tag_labels(df).collect()}
    assert got == {("d", "T"): "first\nsecond", ("d", "U"): None, ("e", "T"): "other dataset"}


def test_symbol_length_warning(spark):
    heads = spark.createDataFrame([("d", "a", "X" * 20), ("d", "b", ""), ("d", "c", "OK"), ("d", "e", None)],
                                  "dataset string, adsh string, symbol string")
    got = sorted((r.adsh, r.symbol_length) for r in filings.check_symbol_length(heads).collect())
    assert got == [("a", 20), ("b", 0)]


def test_per_partition_invariance(spark, golden):
    one = sorted(map(tuple, convert(golden).items.collect()))
    spread = golden.__class__(*(df.repartition(7) for df in (golden.submissions, golden.num_facts,
                                                           golden.presentations, golden.tag_docs, golden.tickers)))
    assert sorted(map(tuple, convert(spread).items.collect())) == one


def test_legacy_text_rendering(golden):
    conv = convert(golden, ConvertOptions(legacy_text=True))
    items = {(r.concept, r.value): r for r in conv.items.collect()}
    assert items[("Assets", 100)].label == "Everything the company owns or controls on the ..."
    assert items[("Capex", -12)].label == "    Cash paid\nCash paid out"
    assert items[("Other", 0)].label == "Series([], )"
    assert items[("Assets", 100)].info == "Total 'assets'"
    f2 = [r for r in conv.documents.collect() if r.adsh == "f2"][0]
    assert (f2.city, f2.country) == ("nan", "nan")
