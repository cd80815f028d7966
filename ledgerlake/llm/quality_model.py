"""Quality classifier: naive Bayes support vectors over n-gram indicators.

A text is the set of its character n-grams (1 to 3 bytes) and of its repetition
n-grams (does a word repeat the one before, over 1 to 4 words), hashed into
``BUCKETS`` indicators.  Each indicator is scaled by the log-count ratio of the two
classes; a linear hinge-loss model is then fitted by dual coordinate descent,
and its margins are calibrated to a score between 0 and 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.texts import map_texts, pack, unpack

BUCKETS = 1 << 18


def indicators(text: str | None):
    """Sorted bucket numbers of the n-grams that occur in a text; NULL and empty texts have none."""
    import operator

    import numpy as np

    data = (text or "").encode("utf-8", "surrogatepass")
    seen = np.zeros(BUCKETS, bool)
    for at in range(0, len(data), 1 << 20):  # long texts in pieces that overlap by two bytes
        one = np.frombuffer(data, np.uint8, min(len(data) - at, (1 << 20) + 2), at).astype(np.uint32)
        seen[one] = True
        two = one[:-1] << np.uint32(8) | one[1:]
        seen[256 + (two * np.uint32(2654435761) >> np.uint32(16))] = True
        three = two[:-1] << np.uint32(8) | one[2:]
        seen[66000 + (three * np.uint32(2654435761) >> np.uint32(15))] = True
    words = data.split()
    again = np.fromiter(map(operator.eq, words[1:], words), np.uint8, max(0, len(words) - 1))
    for n in range(1, 5):
        if len(again) >= n:
            code = np.zeros(len(again) - n + 1, np.int64)
            for k in range(n):
                code = code * 2 + again[k:len(again) - n + 1 + k]
            seen[200000 + (1 << n) + code] = True
    return np.flatnonzero(seen).astype(np.int32)


def fit(docs: DataFrame, labels: DataFrame, rows_per_class: int = 1500, cost: float = 1.0, epochs: int = 20) -> dict:
    """Learn from ``labels(doc_id, quality)`` over the texts of ``docs``.

    At most ``rows_per_class`` labelled rows of each class are used, chosen by a
    hash of ``doc_id``, whatever the size of the tables; a quarter of them
    calibrates the score.  Rows with NULLs and labels other than 0 and 1 are left
    out.  If a class has no rows, every text scores 1 (0 if only class 0 has rows).
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id IS NOT NULL")
    parts = [known.where(F.col("quality") == q).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
             for q in (0, 1)]
    chosen = parts[0].unionByName(parts[1])  # bounded, so it may be broadcast
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = map_texts(texts, "ngrams array<int>", lambda: lambda batch: [[indicators(t) for t in batch]])
    sample = found.select("doc_id", "quality", "ngrams").toLocalIterator()
    return _train(sorted(((r["doc_id"], r["quality"], r["ngrams"]) for r in sample), key=lambda r: r[:2]), cost, epochs)


def _train(rows: list[tuple], cost: float, epochs: int) -> dict:
    import numpy as np

    x = [np.array(r[2], np.int32) for r in rows]
    y = np.array([1.0 if r[1] else -1.0 for r in rows])
    if len(set(y)) < 2:
        return {"constant": 0.0 if len(y) and y[0] < 0 else 1.0}
    order = np.random.default_rng(0).permutation(len(x))
    held, used = order[:len(x) // 4], order[len(x) // 4:]
    counts = {sign: np.ones(BUCKETS) for sign in (1.0, -1.0)}
    for i in used:
        counts[y[i]][x[i]] += 1
    ratio = np.log(counts[1.0] / counts[1.0].sum()) - np.log(counts[-1.0] / counts[-1.0].sum())
    ratio[(counts[1.0] == 1) & (counts[-1.0] == 1)] = 0  # n-grams that the sample doesn't have

    def scaled(i):
        values = ratio[x[i]]
        return values / max(np.sqrt(values @ values), 1e-9)

    values = {i: scaled(i) for i in order}
    weight, bias, alpha = np.zeros(BUCKETS), 0.0, np.zeros(len(x))
    rng = np.random.default_rng(1)
    for _ in range(epochs):
        for i in rng.permutation(used):
            # One dual variable at a time, kept between 0 and the cost; the bias is one more feature of value 1.
            gradient = y[i] * (weight[x[i]] @ values[i] + bias) - 1
            step = min(max(alpha[i] - gradient / 2, 0.0), cost) - alpha[i]
            if step:
                alpha[i] += step
                weight[x[i]] += step * y[i] * values[i]
                bias += step * y[i]
    margins = np.array([weight[x[i]] @ values[i] + bias for i in held])
    slope, shift = _calibrate(margins, y[held] > 0)
    return {"weight": (weight * ratio).astype(np.float32), "square": (ratio ** 2).astype(np.float32),
            "bias": bias, "slope": slope, "shift": shift}


def _calibrate(margins, good) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the held-back margins, by Newton steps on smoothed targets."""
    import numpy as np

    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, theta = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * theta)
        theta = theta + np.clip(step, -2, 2)
    return float(theta[0]), float(theta[1])


def score(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with ``score``: from 0 to 1, higher where quality 1 is likelier; defined for every text, NULL included.

    An existing column ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        import numpy as np

        m = shared.value
        if "constant" in m:
            return lambda texts: [[m["constant"]] * len(texts)]

        def one(text):
            ngrams = indicators(text)
            size = np.sqrt(m["square"][ngrams].sum(dtype=np.float64))
            margin = m["weight"][ngrams].sum(dtype=np.float64) / max(size, 1e-9) + m["bias"]
            return float(1 / (1 + np.exp(-np.clip(m["slope"] * margin + m["shift"], -30, 30))))

        return lambda texts: [[one(t) for t in texts]]

    return map_texts(docs, "score double", start)


def keep_good(docs: DataFrame, model: dict, least: float = 0.7) -> DataFrame:
    """The documents that score ``least`` or more, in the columns of ``docs``."""
    return unpack(score(pack(docs, "text"), model).where(F.col("score") >= least), docs, "text")
