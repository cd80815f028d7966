"""Company names suggested for requests that found no filing.

Names are compared by their pieces of three characters.  Pieces such as those of "holdings inc" are in a large
part of all names, so texts and names are compared in tiles (:mod:`ledgerlake.operators.overlaps`), each of which
gives a text's most similar names there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlake.operators.overlaps import common_elements, compare_tiles
from ledgerlake.operators.reports import resolve_requests
from ledgerlake.session import cut_lineage


def comparable(text: Column) -> Column:
    """Lower case, each run of white space one blank, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def pieces(text: str) -> set[str]:
    """The distinct runs of three characters; none in a shorter text."""
    return {text[i:i + 3] for i in range(len(text) - 2)}


def similar_names(texts: DataFrame, names: DataFrame, most: int = 5) -> DataFrame:
    """``(text, rank, name, similarity)``: the ``most`` names most similar to each distinct ``text``.

    Both sides are distinct and ``text`` is :func:`comparable`.  Similarity is the part of the text's pieces that
    the name has; ties go to the name with fewer pieces, then to the smaller name.
    """
    def best(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        # In the order in which ties are settled: of equally similar names the first ones are wanted.
        held = sorted((len(p), name, p) for name, p in zip(known["name"], map(pieces, known["comparable"])))
        wanted, found = [pieces(text) for text in asked["text"]], []
        for text, own, shared in zip(asked["text"], wanted, common_elements(wanted, (p for *_, p in held))):
            order = shared * len(held) - np.arange(len(held))
            top = np.argpartition(-order, most)[:most] if len(held) > most else range(len(held))
            found += [(text, held[i][1], int(shared[i]), held[i][0], shared[i] / len(own)) for i in top if shared[i]]
        return pd.DataFrame(found, columns=["text", "name", "shared", "held", "similarity"])

    near = compare_tiles(texts.select("text").where("text IS NOT NULL"), names.select("name", comparable(F.col("name")).alias("comparable")),
                         [], best, "text string, name string, shared int, held int, similarity double")
    order = Window.partitionBy("text").orderBy(F.desc("shared"), "held", "name")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("text", "rank", "name", "similarity")


def suggest_companies(requests: DataFrame, headers: DataFrame, most: int = 5) -> DataFrame:
    """The ``most`` similar company names for each request without a filing, with the datasets they filed in."""
    missed = cut_lineage(resolve_requests(requests, headers).where("status = 'no_match'")
                         .select("request_id", comparable(F.col("company")).alias("text")))
    names = cut_lineage(headers.where("name IS NOT NULL").groupBy("name").agg(
        F.min("dataset").alias("first_dataset"), F.max("dataset").alias("last_dataset")))
    found = similar_names(missed.select("text").distinct(), names, most)
    return missed.join(found, "text").join(names, "name").select(
        "request_id", "rank", "name", "similarity", "first_dataset", "last_dataset")
