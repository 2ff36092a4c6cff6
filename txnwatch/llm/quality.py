"""Document quality scores learned from preference pairs (Bradley-Terry).

A document's strength is a weighted sum of features of its text, and the chance that
one document is preferred to another is the logistic function of the difference of
their strengths. The weights minimise the logistic loss over pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.text import shingles, slices, words
from txnwatch.session import ship_package

SAMPLE = 20_000  # labelled documents that weights are fitted on, on average at most
PAIRS = 200_000  # preference pairs drawn from them
CUTS = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.96, 0.99)  # quantiles at which each feature is cut into intervals
BINS = len(CUTS) + 1
RIDGE = 1e-3

# Groups of bytes whose shares of a text are features.
BYTE_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "space": b" \t", "line": b"\n", "stop": b".", "comma": b",", "shout": b"!?", "bar": b"|", "markup": b"<>{}[]()=/\\#*_~^%$&@+",
    "quote": b"\"'`;:-", "high": bytes(range(128, 256)),
}
FEATURES = [*BYTE_GROUPS, "bytes", "word_length", "distinct_words", "distinct_pairs", "distinct_runs", "line_length"]
_GROUP = np.full(256, len(BYTE_GROUPS), np.int64)
for _i, _chars in enumerate(BYTE_GROUPS.values()):
    _GROUP[list(_chars)] = _i


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; a null or empty text has zeros."""
    out = [np.zeros((0, len(FEATURES)))]
    for _, flat, bounds in slices(texts):
        n = np.diff(bounds)
        rows = np.zeros((len(n), len(FEATURES)))
        kind = _GROUP[flat]
        hashes, at = words(flat, bounds)
        for i in range(len(n)):
            if n[i]:
                rows[i, :len(BYTE_GROUPS)] = np.bincount(kind[bounds[i]:bounds[i + 1]], minlength=len(BYTE_GROUPS) + 1)[:-1] / n[i]
        rows[:, -6] = np.log1p(n)
        rows[:, -5] = n / np.maximum(np.diff(at), 1)
        for column, size in ((-4, 1), (-3, 2), (-2, 5)):
            h, s = shingles(hashes, at, size)
            rows[:, column] = [len(np.unique(h[a:b])) / max(b - a, 1) for a, b in zip(s[:-1], s[1:], strict=True)]
        rows[:, -1] = np.log1p(n / (1 + rows[:, list(BYTE_GROUPS).index("line")] * n))
        out.append(rows)
    return np.concatenate(out)


@dataclass(frozen=True)
class Ranking:
    """Strength is the sum of each feature's weight in its interval; ``scale`` and
    ``shift`` turn it into the chance of label 1."""

    cuts: np.ndarray  # FEATURES x (BINS - 1)
    weights: np.ndarray
    scale: float
    shift: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        return one_hot(features, self.cuts) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.strength(features) + self.shift, -500, 500)))


def one_hot(features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    out = np.zeros((len(features), len(cuts), BINS))
    for f, c in enumerate(cuts):
        out[np.arange(len(features)), f, np.searchsorted(c, features[:, f], "right")] = 1
    return out.reshape(len(features), -1)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float, steps: int = 25) -> np.ndarray:
    """Weights of the ridge logistic regression of ``y`` (0/1) on ``x``, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) / len(y) + ridge * w
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_ranking(features: np.ndarray, labels: np.ndarray, pairs: int = PAIRS) -> Ranking:
    """Learns from pairs of a label-1 document preferred to a label-0 document."""
    cuts = np.quantile(features, CUTS, axis=0).T if len(features) else np.zeros((len(FEATURES), BINS - 1))
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(bad):
        always = float(len(good) > 0 or not len(labels))
        return Ranking(cuts, np.zeros(len(FEATURES) * BINS), 0.0, 20 * always - 10)
    x = one_hot(features, cuts)
    rng = np.random.default_rng(0)
    better, worse = rng.choice(good, pairs), rng.choice(bad, pairs)
    gram = np.zeros(x.shape[1])
    for lo in range(0, pairs, 20_000):  # stochastic passes of Newton steps, averaged
        difference = x[better[lo:lo + 20_000]] - x[worse[lo:lo + 20_000]]
        gram += _logistic(difference, np.ones(len(difference)), RIDGE)
    weights = gram / -(-pairs // 20_000)
    scale, shift = _logistic(np.stack([x @ weights, np.ones(len(x))], 1), labels.astype(float), 1e-6)
    return Ranking(cuts, weights, float(scale), float(shift))


def learn_quality(labelled: DataFrame, sample: int = SAMPLE) -> Ranking:
    """Fits a ranking on about ``sample`` rows of ``(doc_id, text, label)``, or all if
    there are fewer, chosen by a hash of ``doc_id``. Rows without a label of 0 or 1 are left out."""
    ship_package()
    rows = labelled.where("label in (0, 1)").select("doc_id", F.col("text").cast("string"), F.col("label").cast("int"))
    share = min(1.0, sample / max(1, labelled.where("label in (0, 1)").count()))
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def measure(batches):
        for batch in batches:
            rows = text_features(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(list(rows), pa.list_(pa.float64())), batch["label"]],
                                             ["doc_id", "features", "label"])

    got = chosen.mapInArrow(measure, "doc_id long, features array<double>, label int").toPandas().sort_values("doc_id")
    features = np.stack(got["features"]) if len(got) else np.zeros((0, len(FEATURES)))
    return fit_ranking(features, got["label"].to_numpy())


def score_quality(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``(doc_id, score)`` for every document from its whole ``text`` alone: the chance,
    0 to 1, that its label is 1. Null and empty texts are scored like any text of no length."""
    ship_package()
    shared = docs.sparkSession.sparkContext.broadcast(ranking)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(shared.value.score(text_features(batch["text"])))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def above_quantile(scored: DataFrame, share: float) -> DataFrame:
    """Adds ``kept``: whether a score reaches the quantile that leaves about ``share`` of
    all rows at or above it (ties are kept together); rows without a score aren't kept."""
    cut = scored.agg(F.percentile_approx("score", 1 - share, 10_000)).first()[0]
    return scored.withColumn("kept", F.coalesce(F.col("score") >= F.lit(cut), F.lit(False)))
