"""Fact values, concept definitions, presentation placements and routed line items.

Join plan of the conversion (per dataset, expressed once over all datasets):

* presentations are reduced to one row per ``(dataset, adsh, tag)`` with a
  partial aggregate, so lookups never multiply facts;
* those placements are restricted to accepted filings and given their
  definition text while they are still one row per filing concept (far fewer
  rows than facts, so the wide text joins the small side);
* the numeric facts are then shuffled once, on ``(dataset, adsh, tag)``, into
  a single inner join.  A filing concept reported many times (dates,
  segments) is the skewed key; Adaptive Query Execution splits such
  partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlake.functions.numbers import exact_number, whole_number
from ledgerlake.functions.text import (display_label, legacy_display_lines, legacy_missing_as_nan,
                                      statement_code)
from ledgerlake.options import DEFAULT, ConvertOptions

PLACEMENT_KEY = ["dataset", "adsh", "tag"]
LINE_ITEM_COLUMNS = ["line_no", "dataset", "adsh", "statement", "concept", "info", "label", "unit", "value"]


def clean_fact_values(num_facts: DataFrame) -> DataFrame:
    """Numeric facts with the value truncated toward zero; others are dropped."""
    value = whole_number(F.col("value"))
    return (num_facts.select("line_no", "dataset", "adsh", "tag", "uom", value.alias("value_long"))
            .where(F.col("value_long").isNotNull()))


def exact_fact_values(num_facts: DataFrame) -> DataFrame:
    """Numeric facts with the value kept as decimal(28,4), rounded half away from zero."""
    value = exact_number(F.col("value"))
    return (num_facts.select("line_no", "dataset", "adsh", "tag", "uom", value.alias("value_exact"))
            .where(F.col("value_exact").isNotNull()))


def legacy_tag_labels(tag_docs: DataFrame) -> DataFrame:
    """Definition text per ``(dataset, tag)`` as the original converter's display formatting printed it."""
    grouped = tag_docs.groupBy("dataset", "tag").agg(F.array_sort(F.collect_list(F.struct("line_no", "doc"))).alias("d"))
    return grouped.select("dataset", "tag", legacy_display_lines(F.transform("d", lambda e: e["doc"])).alias("label"))


def tag_labels(tag_docs: DataFrame) -> DataFrame:
    """Definition text per ``(dataset, tag)``: non-NULL docs in line order joined by newlines."""
    docs = F.collect_list(F.when(F.col("doc").isNotNull(), F.struct("line_no", "doc")))
    grouped = tag_docs.groupBy("dataset", "tag").agg(F.array_sort(docs).alias("docs"))
    label = F.when(F.size("docs") > 0, F.array_join(F.transform("docs", lambda d: d["doc"]), "\n"))
    return grouped.select("dataset", "tag", label.alias("label"))


def presentation_groups(presentations: DataFrame) -> DataFrame:
    """One row per filing concept: line count and its first line's code and label."""
    grouped = presentations.groupBy(*PLACEMENT_KEY).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min(F.struct("line_no", "stmt", "plabel")).alias("first"))
    return grouped.select(*PLACEMENT_KEY, "line_count",
                          statement_code(F.col("first.stmt")).alias("stmt_code"),
                          display_label(F.col("first.plabel")).alias("info"))


def unique_presentations(presentations: DataFrame) -> DataFrame:
    """Filing concepts placed by exactly one presentation line, with its code and label."""
    return (presentation_groups(presentations).where(F.col("line_count") == 1)
            .select(*PLACEMENT_KEY, "stmt_code", "info"))


def ambiguous_presentations(presentations: DataFrame) -> DataFrame:
    """Filing concepts on two or more presentation lines, with their distinct codes."""
    grouped = presentations.groupBy(*PLACEMENT_KEY).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.array_sort(F.collect_set(statement_code(F.col("stmt")))).alias("statements"))
    return grouped.where(F.col("line_count") >= 2)


def _route(codes: dict) -> F.Column:
    code = F.col("stmt_code")
    expr = None
    for raw, statement in codes.items():
        expr = F.when(code == raw, statement) if expr is None else expr.when(code == raw, statement)
    return expr


def statement_placements(presentations: DataFrame, accepted: DataFrame, tag_docs: DataFrame,
                         options: ConvertOptions = DEFAULT) -> DataFrame:
    """Routed placements of accepted filings' concepts, with display and definition text.

    ``presentation="unique"``: exactly one line, whose code is routed.
    ``presentation="per_statement"``: one row per distinct routed code, labelled
    by the first line carrying it.
    """
    # Keeping only accepted filings first lets the grouping by (dataset, adsh, tag)
    # reuse the (dataset, adsh) partitioning of this semi join instead of shuffling again.
    presentations = presentations.join(accepted.select("dataset", "adsh"), ["dataset", "adsh"], "left_semi")
    if options.presentation == "unique":
        placed = unique_presentations(presentations).withColumn("statement", _route(options.statement_codes))
    else:
        coded = presentations.select(*PLACEMENT_KEY, "line_no", statement_code(F.col("stmt")).alias("stmt_code"),
                                     "plabel")
        coded = coded.withColumn("statement", _route(options.statement_codes)).where(F.col("statement").isNotNull())
        placed = (coded.groupBy(*PLACEMENT_KEY, "statement")
                  .agg(F.min(F.struct("line_no", "plabel")).alias("first"))
                  .select(*PLACEMENT_KEY, "statement", display_label(F.col("first.plabel")).alias("info")))
    placed = placed.where(F.col("statement").isNotNull())
    if not options.legacy_text:
        return (placed.join(tag_labels(tag_docs), ["dataset", "tag"], "left")
                .select(*PLACEMENT_KEY, "statement", "info", "label"))
    info = legacy_display_lines(F.array("info"))
    label = F.coalesce(F.col("label"), F.lit("Series([], )"))
    return (placed.join(legacy_tag_labels(tag_docs), ["dataset", "tag"], "left")
            .select(*PLACEMENT_KEY, "statement", info.alias("info"), label.alias("label")))


def line_items(num_facts: DataFrame, presentations: DataFrame, tag_docs: DataFrame,
               accepted: DataFrame, options: ConvertOptions = DEFAULT) -> DataFrame:
    """Kept facts of accepted filings as routed statement line items.

    ``accepted`` holds the accepted ``(dataset, adsh)`` pairs.  With default
    options the value is the whole number; with ``exact_values`` it is the
    decimal(28,4) value.
    """
    facts = exact_fact_values(num_facts) if options.exact_values else clean_fact_values(num_facts)
    value_col = "value_exact" if options.exact_values else "value_long"
    placements = statement_placements(presentations, accepted, tag_docs, options)
    items = facts.join(placements, PLACEMENT_KEY, "inner")
    unit = legacy_missing_as_nan(F.col("uom")) if options.legacy_text else F.col("uom")
    return items.select("line_no", "dataset", "adsh", "statement", F.col("tag").alias("concept"), "info",
                        "label", unit.alias("unit"), F.col(value_col).alias("value"))


def dropped_facts(num_facts: DataFrame, presentations: DataFrame, accepted: DataFrame,
                  options: ConvertOptions = DEFAULT) -> DataFrame:
    """Every fact the default conversion does not keep, with the first failing reason.

    Reasons in order: ``filing`` (not accepted), ``value`` (not numeric),
    ``presentation`` (zero or several lines), ``statement`` (code not routed).
    """
    groups = presentation_groups(presentations).select(*PLACEMENT_KEY, "line_count", "stmt_code")
    flags = accepted.select("dataset", "adsh", F.lit(True).alias("accepted"))
    facts = num_facts.select("line_no", "dataset", "adsh", "tag", "value")
    joined = facts.join(flags, ["dataset", "adsh"], "left").join(groups, PLACEMENT_KEY, "left")
    reason = (F.when(F.col("accepted").isNull(), "filing")
              .when(whole_number(F.col("value")).isNull(), "value")
              .when(F.coalesce(F.col("line_count"), F.lit(0)) != 1, "presentation")
              .when(_route(options.statement_codes).isNull(), "statement"))
    return (joined.select("line_no", "dataset", "adsh", "tag", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def numeric_fact_counts(num_facts: DataFrame) -> DataFrame:
    """Numeric facts per filing, repeats counted."""
    return (num_facts.where(whole_number(F.col("value")).isNotNull())
            .groupBy("dataset", "adsh").agg(F.count(F.lit(1)).alias("numeric_facts")))
