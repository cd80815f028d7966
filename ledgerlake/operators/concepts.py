"""Companies' own concepts matched to standard ones by the words of their labels and definitions.

Definitions share many frequent words, so a dataset's own and standard concepts are compared in tiles
(:mod:`ledgerlake.operators.overlaps`), each of which gives a concept's best match there.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ledgerlake.operators.overlaps import common_elements, compare_tiles
from ledgerlake.session import cut_lineage

CONCEPT = ["dataset", "tag", "version"]


def concept_words(tag_docs: DataFrame) -> DataFrame:
    """Each concept's first line as ``custom`` and ``words``: the distinct lower-cased runs of letters and digits of label and definition."""
    first = tag_docs.groupBy(*CONCEPT).agg(F.min(F.struct("line_no", "custom", "tlabel", "doc")).alias("f"))
    runs = F.regexp_extract_all(F.concat_ws(" ", "f.tlabel", "f.doc"), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    return first.select(*CONCEPT, F.col("f.custom").alias("custom"), F.array_distinct(F.transform(runs, F.lower)).alias("words"))


def _best_matches(own: pd.DataFrame, standard: pd.DataFrame) -> pd.DataFrame:
    """The most similar of the ``standard`` concepts for each own one that shares a word with any."""
    # Of equally similar concepts the smallest tag and version is wanted; NULL comes first.
    held = sorted(((tag is not None, tag or "", version is not None, version or "", tag, version, text.split(" "))
                   for tag, version, text in zip(standard["tag"], standard["version"], standard["words"])), key=lambda h: h[:4])
    sizes = pd.Series([len(h[-1]) for h in held], dtype=int).to_numpy()
    words, found = [text.split(" ") for text in own["words"]], []
    for concept, mine, shared in zip(own[CONCEPT].itertuples(index=False), words, common_elements(words, (h[-1] for h in held))):
        similarity = shared / (sizes + len(mine) - shared)
        best = int(similarity.argmax()) if len(held) else 0
        if len(held) and shared[best]:
            found.append((*concept, *held[best][4:6], similarity[best]))
    return pd.DataFrame(found, columns=[*CONCEPT, "standard_tag", "standard_version", "similarity"])


def match_custom_concepts(tag_docs: DataFrame) -> DataFrame:
    """Per company concept, the standard concept of its dataset that shares the largest part of both their words.

    Ties go to the smallest tag, then version.  Without any shared word the match is NULL and ``similarity`` 0.
    """
    concepts = cut_lineage(concept_words(tag_docs).where(F.col("custom").isin("0", "1")))
    worded = concepts.where(F.size("words") > 0).select(*CONCEPT, "custom", F.array_join("words", " ").alias("words"))
    own, standard = (worded.where(F.col("custom") == c).drop("custom") for c in "10")
    found = compare_tiles(own, standard, ["dataset"], _best_matches, "dataset string, tag string, version string, "
                          "standard_tag string, standard_version string, similarity double")
    best = F.min(F.struct((-F.col("similarity")).alias("order"), "standard_tag", "standard_version")).alias("b")
    matches = found.groupBy(*CONCEPT).agg(best).select(*CONCEPT, "b.standard_tag", "b.standard_version", (-F.col("b.order")).alias("similarity"))
    return concepts.where("custom = '1'").select(*CONCEPT).join(matches, CONCEPT, "left").fillna(0.0, ["similarity"])
