"""Ready-to-run queries over a folder of stored raw tables.

Each function takes a session and the folder holding the Parquet tables
(``submissions``, ``num_facts``, ``presentations``, ``tag_docs``, ``tickers``,
``filing_docs``, ``archives``, ``index_pages``, ``report_requests``) plus the
query's own parameters, and returns a lazy DataFrame.  Queries over statement
tables build them from the raw tables in the same plan; a deployment that has
stored tables passes those to :mod:`ledgerlake.operators.reports` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.operators import concepts, facts, filings, reports, suggestions, warehouse
from ledgerlake.options import DEFAULT, INCOME_PRESET, ConvertOptions
from ledgerlake.plans.convert import convert
from ledgerlake.sources import documents as docsrc
from ledgerlake.sources.tables import read_raw_tables, read_table


def _conversion(spark: SparkSession, folder: str, options: ConvertOptions = DEFAULT, dataset: str | None = None):
    return convert(read_raw_tables(spark, folder), options, dataset)


def statement_tables(spark: SparkSession, folder: str, dataset: str | None = None,
                     fields: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(main, facts)`` built from the raw tables of every dataset, or of one.

    Ids are numbered within a dataset, so restricting the inputs to one dataset
    before numbering gives that dataset's rows unchanged.  ``fields`` limits the
    facts to these fields of their items, which are then computed only once.
    """
    conv = _conversion(spark, folder, dataset=dataset)
    return warehouse.statement_tables_from_items(conv.items, conv.headers, fields)


# Conversion steps -----------------------------------------------------------

def first_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed company's symbol, taken from its first ticker line."""
    return filings.first_ticker(read_table(spark, folder, "tickers"))


def filing_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned headers of every accepted filing."""
    return _conversion(spark, folder).headers


def rejected_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected filing with the first failing reason."""
    return _conversion(spark, folder).rejected


def clean_fact_values(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric facts with values truncated toward zero."""
    return facts.clean_fact_values(read_table(spark, folder, "num_facts"))


def tag_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Definition text per dataset and concept."""
    return facts.tag_labels(read_table(spark, folder, "tag_docs"))


def unique_presentations(spark: SparkSession, folder: str) -> DataFrame:
    """Filing concepts placed by exactly one presentation line."""
    return facts.unique_presentations(read_table(spark, folder, "presentations"))


def ambiguous_presentations(spark: SparkSession, folder: str) -> DataFrame:
    """Filing concepts on several presentation lines, whose facts are dropped."""
    return facts.ambiguous_presentations(read_table(spark, folder, "presentations"))


def line_items(spark: SparkSession, folder: str) -> DataFrame:
    """Routed statement line items of accepted filings."""
    return _conversion(spark, folder).items


def line_items_income_preset(spark: SparkSession, folder: str) -> DataFrame:
    """Line items with income-statement code IS also routed to the income array."""
    return _conversion(spark, folder, INCOME_PRESET).items


def line_items_per_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Line items kept once per distinct routed statement code."""
    return _conversion(spark, folder, ConvertOptions(presentation="per_statement")).items


def legacy_label_text(spark: SparkSession, folder: str) -> DataFrame:
    """Line items with definitions and display labels rendered as the original display formatting did."""
    return _conversion(spark, folder, ConvertOptions(legacy_text=True)).items


def dropped_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact the conversion does not keep, with the first failing reason."""
    return _conversion(spark, folder).dropped


def nest_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted filing's items as three statement arrays in line order."""
    return _conversion(spark, folder).nested


def filing_documents(spark: SparkSession, folder: str, dataset: str | None = None) -> DataFrame:
    """Documents of one dataset, or of every dataset when ``dataset`` is None."""
    return _conversion(spark, folder, dataset=dataset).documents


def serialize_documents(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """JSON text of each converted document of one dataset."""
    return _conversion(spark, folder, dataset=dataset).serialized


def conversion_stats(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Per converted filing of one dataset: numeric facts, items per statement, JSON size."""
    return _conversion(spark, folder, dataset=dataset).conversion_stats()


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: lines and filings read, written, rejected by reason, items kept."""
    return _conversion(spark, folder).dataset_summary()


def check_symbol_length(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted filings whose symbol is empty or longer than 19 characters."""
    return filings.check_symbol_length(_conversion(spark, folder).headers)


# Documents, landing and statement tables from exported files ---------------

def read_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the current, loadable export documents."""
    return docsrc.read_json_documents(read_table(spark, folder, "filing_docs"))


def quarantine_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Current export files that are not loadable documents, with the reason."""
    return docsrc.quarantine_documents(read_table(spark, folder, "filing_docs"))


def landing_table(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows (typed header columns, nested data, per-dataset id) from the export documents."""
    return warehouse.landing_from_documents(read_json_documents(spark, folder))


def _landing_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.landing_with_offsets(read_json_documents(spark, folder))


def main_table(spark: SparkSession, folder: str) -> DataFrame:
    """Filing header table built from the export documents."""
    return warehouse.main_table(_landing_with_offsets(spark, folder))


def flatten_balance_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Balance-sheet items of the export documents with dense per-dataset ids."""
    return warehouse.flatten_statement(_landing_with_offsets(spark, folder), "bs")


def flatten_cash_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Cash-flow items of the export documents with dense per-dataset ids."""
    return warehouse.flatten_statement(_landing_with_offsets(spark, folder), "cf")


def flatten_income(spark: SparkSession, folder: str) -> DataFrame:
    """Income-statement items of the export documents with dense per-dataset ids."""
    return warehouse.flatten_statement(_landing_with_offsets(spark, folder), "ic")


def document_statement_facts(spark: SparkSession, folder: str) -> DataFrame:
    """All statement items of the export documents as one fact table."""
    return warehouse.statement_facts(_landing_with_offsets(spark, folder))


def document_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(main, facts)`` built from the exported documents."""
    landing = _landing_with_offsets(spark, folder)
    return warehouse.main_table(landing), warehouse.statement_facts(landing)


# Reports over statement tables built from the raw tables -------------------


def sum_by_concept(spark: SparkSession, folder: str) -> DataFrame:
    """Totals need no item ids, so they read the line items directly."""
    return reports.sum_by_concept(_conversion(spark, folder).items)


def mixed_unit_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Concepts whose totals would add values of different units."""
    return reports.mixed_unit_concepts(_conversion(spark, folder).items)


def fetch_statement(spark: SparkSession, folder: str, year: int, quarter: int, statement: str) -> DataFrame:
    """One quarterly dataset's whole main, bs, cf or ic table."""
    main, fact_table = statement_tables(spark, folder, reports.dataset_name(year, quarter))
    return reports.fetch_statement(main, fact_table, year, quarter, statement)


def main_rows(spark: SparkSession, folder: str, dataset: str | None = None) -> DataFrame:
    """The ``main`` table built from the raw tables (of one dataset when given)."""
    return warehouse.main_from_headers(_conversion(spark, folder, dataset=dataset).headers)


def search_company(spark: SparkSession, folder: str, dataset: str, fragment: str) -> DataFrame:
    """Filings of a dataset whose company name matches a fragment."""
    main = main_rows(spark, folder, dataset)
    return reports.search_company(main, dataset, fragment)


def company_facts(spark: SparkSession, folder: str, dataset: str, fragment: str, statement: str) -> DataFrame:
    """Every item of one statement for the single filing matching a name fragment."""
    main, fact_table = statement_tables(spark, folder, dataset)
    return reports.company_facts(main, fact_table, dataset, fragment, statement)


def company_concept_totals(spark: SparkSession, folder: str, year: int, quarter: int, fragment: str,
                           statement: str) -> DataFrame:
    """Matching and totals use ``adsh``, so filing headers and line items stand in for main and facts."""
    conv = _conversion(spark, folder, dataset=reports.dataset_name(year, quarter))
    return reports.company_concept_totals(conv.headers, conv.items, year, quarter, fragment, statement)


def exact_value_totals(spark: SparkSession, folder: str, year: int, quarter: int, fragment: str,
                       statement: str) -> DataFrame:
    """Concept totals of one company's statement with values kept to four decimals."""
    dataset = reports.dataset_name(year, quarter)
    conv = _conversion(spark, folder, ConvertOptions(exact_values=True), dataset=dataset)
    totals = reports.company_concept_totals(conv.headers, conv.items, year, quarter, fragment, statement)
    return totals


def answer_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Concept totals, or the reason there are none, for every logged request."""
    conv = _conversion(spark, folder)
    return reports.answer_report_requests(read_table(spark, folder, "report_requests"), conv.headers, conv.items)


def suggest_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Similar company names for every logged request that found no filing."""
    headers = _conversion(spark, folder).headers
    return suggestions.suggest_companies(read_table(spark, folder, "report_requests"), headers)


def company_totals_all_datasets(spark: SparkSession, folder: str, fragment: str, statement: str) -> DataFrame:
    """One company's concept totals for a statement in every dataset."""
    conv = _conversion(spark, folder)
    return reports.company_totals_all_datasets(conv.headers, conv.items, fragment, statement)


def preview(spark: SparkSession, folder: str, dataset: str, n: int = 5) -> DataFrame:
    """The first filing headers of a dataset."""
    main = main_rows(spark, folder, dataset)
    return reports.preview(main, dataset, n)


def export_json_records(spark: SparkSession, folder: str, year: int, quarter: int, statement: str) -> DataFrame:
    """A fetched statement table as one JSON record per row."""
    table = fetch_statement(spark, folder, year, quarter, statement)
    kind = reports.statement_type(statement)
    key = "main_id" if kind == "main" else f"{kind}_id"
    return reports.json_records(table, ["dataset", key])


def denormalized_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Statement items with company, ticker, filing date and fiscal year."""
    raw = read_raw_tables(spark, folder)
    conv = convert(raw)
    main, fact_table = warehouse.statement_tables_from_items(conv.items, conv.headers, ["concept", "unit", "value"])
    return reports.denormalized_facts(fact_table, main, filings.first_submission_lines(raw.submissions))


def match_custom_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Each company-specific concept with the standard concept of the most similar wording."""
    return concepts.match_custom_concepts(read_table(spark, folder, "tag_docs"))
