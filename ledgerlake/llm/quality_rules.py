"""Quality rules with certified thresholds, in SQL expressions only.

Fixed base rules reject texts that are too short or mostly repeat themselves.  Further
measures (share of symbols, of duplicate lines, of repeated words, mean word length)
get a cutoff per stratum, for instance per language.  A cutoff is used only if
labelled documents prove, by an exact binomial bound, that it rejects few good documents there.
All candidate cutoffs of all strata are tested together, under a Bonferroni correction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlake.llm.texts import SPACE, pack, stored, unpack

#: Candidate cutoffs; a document is rejected when its measure is above the cutoff.
CUTOFFS = {
    "symbols": (0.01, 0.02, 0.05, 0.1, 0.2, 0.3),
    "duplicate_lines": (0.05, 0.1, 0.2, 0.3, 0.5),
    "repeated_words": (0.01, 0.02, 0.05, 0.1, 0.15),
    "word_length": (9.0, 10.0, 12.0, 15.0, 20.0),
}
WINDOW = 5
MEASURED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with counts over the whole text; NULL and empty texts count 0 everywhere.

    ``n_words`` words between ASCII white space; ``word_chars`` their characters;
    ``n_symbols`` characters out of ``#*$%&|<>``; ``n_lines`` lines with a word and
    ``n_dup_lines`` those equal to an earlier one; ``n_repeat_words`` words inside
    five-word windows that occur twice or more in the text.  Columns of ``docs`` with
    these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda chars: F.length(F.translate(text, chars, "")).cast("long")
    # Each step uses arrays of the step before, so that no expression is worked out per element.
    words = docs.drop(*MEASURED).select("*", F.filter(F.split(text, SPACE + "+"), lambda w: w != "").alias("_words"))
    windows = F.when(F.size("_words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, " \t\x0b\f\r", "") != "")
    counted = words.select("*", windows.alias("_windows"), lines.alias("_lines"))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.when(repeats, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    sorted_ = counted.select("*", placed.alias("_placed"))
    twice = F.filter("_placed", lambda x, j: (x["h"] == F.get("_placed", j - 1)["h"]).eqNullSafe(True)
                     | (x["h"] == F.get("_placed", j + 1)["h"]).eqNullSafe(True))
    covered = F.aggregate(
        F.array_sort(F.transform(twice, lambda x: x["i"])), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, i: F.struct((i + WINDOW).alias("end"), (acc["n"] + i + WINDOW - F.greatest(acc["end"], i)).alias("n")),
        lambda acc: acc["n"])
    return sorted_.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in MEASURED],
        F.size("_words").cast("long").alias("n_words"), without(" \t\n\x0b\f\r").alias("word_chars"),
        (F.length(text) - without("#*$%&|<>")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), F.size("_lines").cast("long").alias("n_lines"))


def base_failed() -> Column:
    """Fewer than 10 words, or more than a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _measures() -> dict[str, Column]:
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {"symbols": share("n_symbols", "word_chars"), "duplicate_lines": share("n_dup_lines", "n_lines"),
            "repeated_words": share("n_repeat_words", "n_words"), "word_length": share("word_chars", "n_words")}


def binomial_cdf(hits: Column, trials: Column, rate: float) -> Column:
    """Exact probability of at most ``hits`` successes in ``trials``, summed in logarithms."""
    odds = F.log(F.lit(rate / (1 - rate)))
    first = trials * F.log(F.lit(1 - rate))
    steps = F.when(hits > 0, F.sequence(F.lit(1).cast("long"), hits)).otherwise(F.array().cast("array<long>"))
    term = lambda acc, i: acc["term"] + F.log((trials - i + 1) / i) + odds
    added = lambda a, b: F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b)))
    return F.exp(F.aggregate(steps, F.struct(first.alias("term"), first.alias("sum")),
                             lambda acc, i: F.struct(term(acc, i).alias("term"), added(acc["sum"], term(acc, i)).alias("sum")),
                             lambda acc: acc["sum"]))


def certified_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05,
                      error: float = 0.05) -> DataFrame:
    """``(stratum, symbols, duplicate_lines, repeated_words, word_length)``: the cutoffs in use, NULL for none.

    With probability ``1 - error``, in every stratum all cutoffs together reject
    at most the share ``risk`` of the good documents that pass the base rules.  Among
    certified cutoffs the one that rejects most bad documents is taken, the
    widest if several do.  ``labels(doc_id, quality)`` of contradictory or NULL quality are left out.
    """
    known = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("_other")).where("quality = _other").drop("_other"))
    tests = F.array(*[F.struct(F.lit(name).alias("measure"), F.lit(cut).alias("cutoff"), (value > cut).alias("rejected"))
                      for name, value in _measures().items() for cut in CUTOFFS[name]])
    rows = (measured.where(~base_failed()).select("doc_id", F.col(stratum).alias("stratum"), tests.alias("tests"))
            .join(known, "doc_id").select("stratum", "quality", F.explode("tests").alias("t")))
    good, rejected = F.col("quality") == 1, F.col("t.rejected")
    counts = rows.groupBy("stratum", "t.measure", "t.cutoff").agg(
        F.count_if(good).alias("good"), F.count_if(good & rejected).alias("lost"), F.count_if(~good & rejected).alias("caught"))
    strata = measured.select(F.col(stratum).alias("s")).distinct().agg(F.count(F.lit(1)).alias("strata"))
    rate = risk / len(CUTOFFS)  # the measures share the risk
    tried = F.col("strata") * sum(map(len, CUTOFFS.values()))
    chance = F.when(F.col("lost") <= F.col("good") * rate, binomial_cdf(F.col("lost"), F.col("good"), rate)).otherwise(1.0)
    proven = counts.join(F.broadcast(strata)).where((chance <= error / tried) & (F.col("caught") > 0))
    best = proven.groupBy("stratum", "measure").agg(F.max(F.struct("caught", "cutoff"))["cutoff"].alias("cutoff"))
    return best.groupBy("stratum").agg(*[F.max(F.when(F.col("measure") == m, F.col("cutoff"))).alias(m) for m in CUTOFFS])


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``; a stratum without cutoffs has only the base rules."""
    limits = cutoffs.select(*[F.col(c).alias(f"_{c}") for c in cutoffs.columns])
    joined = measured.join(limits, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    rejected = base_failed()
    for name, value in _measures().items():
        rejected = rejected | F.coalesce(value > F.col(f"_{name}"), F.lit(False))
    return joined.withColumns({"base_failed": base_failed(), "kept": ~rejected}).drop(*limits.columns)


def keep_by_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The documents that pass all rules, in the columns of ``docs``."""
    measured = measure_texts(pack(docs, "doc_id", "text", stratum))
    cutoffs = certified_cutoffs(stored(measured.drop("text", "_row"), "text-measures"), labels, stratum)
    return unpack(judge(measured, cutoffs, stratum).where("kept"), docs, "doc_id", "text", stratum)
