"""Secrets in texts: wide candidate patterns, and a random forest that takes out false findings.

Candidates are long runs of letters, digits and key characters that mix letters and
digits, keys of several such parts with dots between, values of any length that are
quoted or assigned after words such as "password", and passwords in addresses.  The forest sees their length, how usual their character transitions are,
how much of them dictionary words cover, the path they come from and
the words beside them.  It learns from findings that people have marked as right or wrong.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.texts import map_texts, pack, unpack

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=.@-])[A-Za-z0-9+/_=-]{16,}(?![A-Za-z0-9@])")
#: Parts joined by dots, one of them at least as long as a key.
DOTTED = re.compile(r"(?<![A-Za-z0-9+/_=.@-])(?=[A-Za-z0-9_.-]*[A-Za-z0-9_-]{16})[A-Za-z0-9_-]+(?:\.[A-Za-z0-9_-]+)+(?![A-Za-z0-9@])")
_named = r"(?:password|passwd|passphrase|pwd|secret|token|(?:api|access|private)[_-]?key|credential|auth)[A-Za-z0-9_-]{0,40}[\"']?\s{0,3}"
#: A value in quotes, or one behind a colon or equals sign.
ASSIGNED = re.compile(_named + r"""(?:(?:=>|:=|[:=]|is\b)\s{0,3})?(?:"([^"\n]+)"|'([^'\n]+)')|""" + _named + r"""(?:=>|:=|[:=])\s{0,3}([^\s"',;<>]+)""", re.I)
ADDRESS = re.compile(r"://[^\s/:@]*:([^\s/]+)@")
NEAR = 40
SECRET_WORDS = ("token", "secret", "password", "passwd", "apikey", "api_key", "key", "credential", "auth")
NAME_WORDS = ("commit", "sha", "hash", "checksum", "digest", "uuid", "build", "version", "id")
SAMPLE_PATHS = ("test", "example", "sample", "fixture", "doc", "mock")
FINDINGS = "array<struct<start:int,end:int,candidate:string,before:string,after:string>>"


def candidates(text: str | None) -> list[dict]:
    text = text or ""
    spans = {m.span() for m in CANDIDATE.finditer(text) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])}
    if "." in text:
        spans |= {m.span() for m in DOTTED.finditer(text)}
    lower = text.lower()
    if any(word in lower for word in ("passw", "passphrase", "pwd", "secret", "token", "key", "credential", "auth")):
        spans |= {m.span(m.lastindex) for m in ASSIGNED.finditer(text)}
    if "://" in text:
        spans |= {m.span(1) for m in ADDRESS.finditer(text)}
    return [{"start": a, "end": b, "candidate": text[a:b], "before": text[max(0, a - NEAR):a], "after": text[b:b + NEAR]}
            for a, b in sorted(spans)]


def features(dictionary: list[str]):
    """A function from a finding and its path to the numbers that the forest learns from."""
    import math
    from collections import Counter

    words = sorted({w.lower() for w in dictionary if len(w) > 2}, key=len, reverse=True)
    cover = re.compile("|".join(map(re.escape, words))) if words else None
    pairs = Counter(a + b for w in words for a, b in zip(w, w[1:]))
    total = sum(pairs.values()) + 700

    def kind(c):
        return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3

    def one(finding, path):
        value, before = finding["candidate"] or "", (finding["before"] or "").lower()
        low, steps = value.lower(), max(1, len(value) - 1)
        usual = sum(math.log((pairs[a + b] + 1) / total) for a, b in zip(low, low[1:])) / steps
        changes = sum(kind(a) != kind(b) for a, b in zip(value, value[1:])) / steps
        covered = sum(len(m) for m in cover.findall(low)) / max(1, len(value)) if cover else 0.0
        beside = re.findall("[a-z_]+", before)[-3:]
        has = lambda names, found: float(any(n in w for w in found for n in names))
        return [float(len(value)), usual, changes, covered, sum(map(str.isdigit, value)) / max(1, len(value)),
                len(set(value)) / max(1, len(value)), has(SAMPLE_PATHS, [(path or "").lower()]), has(SECRET_WORDS, beside),
                has(NAME_WORDS, beside), float(before.rstrip()[-1:] in ("=", ":", '"', "'")),
                float((finding["after"] or "")[:1] in ('"', "'"))]

    return one


def _with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """``findings`` with a vector column for its columns ``finding`` and ``path``."""
    shared = findings.sparkSession.sparkContext.broadcast(dictionary)

    def start():
        compute = features(shared.value)
        return lambda rows: [[compute(r["finding"], r["path"]) for r in rows]]

    both = findings.withColumn("_both", F.struct("finding", "path"))
    return map_texts(both, "_numbers array<double>", start, "_both").withColumn("features", array_to_vector("_numbers"))


def fit(labelled: DataFrame, trees: int = 40, rows: int = 20_000, words: int = 5_000) -> tuple:
    """Learn from ``labelled(candidate, before, after, path, secret)``; ``secret`` is 1 for right findings, 0 for false ones.

    At most ``rows`` findings are used, chosen by hash, and the ``words`` commonest
    words beside them as dictionary.  Rows with a NULL mark are left out.  Needs findings of both kinds.
    """
    known = (labelled.where("secret IN (0, 1) AND candidate IS NOT NULL")
             .orderBy(F.xxhash64("candidate", "before"), "candidate").limit(rows))
    beside = F.explode(F.split(F.lower(F.concat_ws(" ", "before", "after")), r"[^\p{L}]+"))
    common = (known.select(beside.alias("word")).where("length(word) > 2").groupBy("word").count()
              .orderBy(F.desc("count"), "word").limit(words))
    dictionary = [r["word"] for r in common.collect()]
    marked = known.select(F.struct("candidate", "before", "after").alias("finding"), "path", F.col("secret").cast("double").alias("label"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=7)
    return forest.fit(_with_features(marked, dictionary).select("features", "label")), dictionary


def find_secrets(docs: DataFrame, model: tuple, path: str = "source", least: float = 0.5) -> DataFrame:
    """``(doc_id, start, end, candidate, score)`` for candidates that the forest takes for secrets.

    Offsets are in characters, end exclusive.  NULL and empty texts have no candidates.
    """
    forest, dictionary = model
    start = lambda: lambda texts: [[candidates(t) for t in texts]]
    listed = map_texts(docs.select("doc_id", F.col(path).alias("path"), "text"), f"found {FINDINGS}", start)
    single = listed.select("doc_id", "path", F.explode("found").alias("finding"))
    scored = forest.transform(_with_features(single, dictionary)).withColumn("score", vector_to_array("probability")[1])
    return scored.where(F.col("score") >= least).select("doc_id", "finding.start", "finding.end", "finding.candidate", "score")


def _masked(text: str | None, findings: list | None) -> str | None:
    """``text`` with ``<secret>`` in place of the findings, sorted by start, that it really holds."""
    at, kept = 0, []
    for start, end, candidate in findings or []:
        if text is None or text[start:end] != candidate:
            continue
        if start >= at:
            kept += [text[at:start], "<secret>"]
        at = max(at, end)
    return "".join([*kept, text[at:]]) if kept else text


def mask_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """``docs`` with the places of ``findings(doc_id, start, end, candidate)`` replaced by ``<secret>``; overlapping ones become one.

    Equal words elsewhere stay.  So do rows without an id, and texts that don't hold
    the candidate at its place, such as another text under the same id.
    """
    mine = findings.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end", "candidate"))).alias("_secrets"))
    joined = pack(docs, "doc_id", "text").join(mine, "doc_id", "left")
    masked = F.udf(_masked, "string", useArrow=True)
    return unpack(joined.withColumn("text", masked("text", "_secrets")), docs, "doc_id", "text")
