"""Which languages a text is written in, and in what proportions.

Each language has the frequencies of its hashed 4-byte n-grams. A text is read as
short stretches, each written in one language of the text's mixture; expectation
maximisation finds the proportions, and a further language enters the set only if
the likelihood it adds outweighs its penalty. Each text is read alone, with spaces
after its end, in learning and in prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.text import FOLDED_VALUES, U64, slices
from txnwatch.session import ship_package

GRAM = 4
BUCKETS = 1 << 16
STRETCH = 48  # bytes of a stretch
STEPS = 8  # EM steps for each number of languages
PENALTY = 6.0  # log-likelihood that a further language must add, besides its BIC term
LANGUAGES = 200  # the most frequent labels are learned; a dirty column can hold any number
SAMPLE = 4000  # labelled documents of a language that it is learned from, on average
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``weights[g, l]``: log-probability of n-gram bucket ``g`` in ``languages[l]``."""

    languages: list[str]
    weights: np.ndarray


def gram_buckets(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte, A-Z as a-z; behind its end a text
    goes on with spaces, whatever text comes next."""
    if not len(flat):
        return np.zeros(0, np.int64)
    size = np.diff(bounds)
    at = np.arange(len(flat)) + np.repeat(np.arange(len(size)) * (GRAM - 1), size)
    values = np.full(len(flat) + len(size) * (GRAM - 1), FOLDED_VALUES[32])
    values[at] = FOLDED_VALUES[flat]
    n = len(values) - GRAM + 1
    h = values[:n].copy()
    for k in range(1, GRAM):
        h *= U64(0x9E3779B97F4A7C15)
        h += values[k:k + n]
    return (h[at] * U64(0xD6E8FEB86659FD93) >> U64(48)).astype(np.int64)


def learn_languages(docs: DataFrame, sample: int = SAMPLE, languages: int = LANGUAGES) -> LanguageModel:
    """Learns the values of ``lang`` in ``docs`` from about ``sample`` documents of each (all,
    if there are fewer), chosen by a hash of ``doc_id``. Null is no language; beyond
    ``languages`` values, only the most frequent are learned (ties: the first by name)."""
    ship_package()
    known = docs.where("lang is not null and text is not null")
    most = known.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(languages)
    sizes = {r["lang"]: r["n"] for r in most.collect()}
    languages = sorted(sizes)
    place = {k: i for i, k in enumerate(languages)}
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / n))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches):
        total = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            lang = batch["lang"].to_pylist()
            for row, flat, bounds in slices(batch["text"]):
                grams = gram_buckets(flat, bounds)
                for i in range(len(bounds) - 1):
                    np.add.at(total[place[lang[row + i]]], grams[bounds[i]:bounds[i + 1]], 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["cell", "n"])

    # One row per language and bucket at most, whatever the corpus.
    got = (chosen.select("lang", "text").mapInArrow(count, "cell long, n long")
           .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full(len(languages) * BUCKETS, 0.1)
    counts[got["cell"].to_numpy(np.int64)] += got["n"].to_numpy(np.float64)
    counts = counts.reshape(len(languages), BUCKETS)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32).copy())


def _mixtures(scores: np.ndarray, text: np.ndarray, at: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions and log-likelihood of each text for its allowed languages, from its
    stretches' log-likelihoods; stretches ``at[i]:at[i + 1]`` belong to text ``i``."""
    top = scores.max(axis=1, keepdims=True)
    like = np.exp(scores - top)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        part = share[text] * like + 1e-30
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, at[:-1]) * allowed + 1e-9 * allowed
        share /= share.sum(axis=1, keepdims=True)
    total = np.log((share[text] * like).sum(axis=1) + 1e-30) + top[:, 0]
    return share, np.add.reduceat(total, at[:-1])


def text_mixtures(model: LanguageModel, flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each text's proportions of the model's languages; those outside its set are 0."""
    lengths = np.diff(bounds)
    units = np.maximum(-(-lengths // STRETCH), 1)
    at = np.concatenate([[0], np.cumsum(units)])
    text = np.repeat(np.arange(len(lengths)), units)
    begin = bounds[:-1][text] + (np.arange(at[-1]) - at[text]) * STRETCH
    rows = gram_buckets(flat, bounds)
    scores = np.zeros((len(begin), len(model.languages)))
    filled = np.flatnonzero(begin < bounds[1:][text])
    if len(filled):
        for k in range(len(model.languages)):
            scores[filled, k] = np.add.reduceat(model.weights[:, k][rows], begin[filled])
    every = np.ones((len(lengths), len(model.languages)))
    full, _ = _mixtures(scores, text, at, every)
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1, kind="stable")
    best, value = _mixtures(scores, text, at, (rank < 1).astype(float))
    rising = np.arange(len(lengths))  # texts whose last further language was worth its penalty
    for m in range(2, len(model.languages) + 1):
        mine = np.isin(text, rising)
        begins = np.concatenate([[0], np.cumsum(units[rising])])
        share, now = _mixtures(scores[mine], np.repeat(np.arange(len(rising)), units[rising]), begins, (rank[rising] < m).astype(float))
        now = now - (m - 1) * (PENALTY + 0.5 * np.log(units[rising]))
        better = now > value[rising]
        rising = rising[better]
        best[rising], value[rising] = share[better], now[better]
        if not len(rising):
            break
    return best


def language_of(text: Column, model: LanguageModel) -> Column:
    """``(lang_pred, score, languages)`` of each whole text.

    ``languages`` maps the chosen set to proportions, ``lang_pred`` is the largest (ties:
    the first by name) and ``score`` its proportion. A text that is null or has no letter,
    or a model without languages, gives ``und``, 0 and an empty map.
    """
    ship_package()

    @F.arrow_udf("struct<lang_pred: string, score: double, languages: map<string, double>>")
    def identify(texts: pa.Array) -> pa.Array:
        found = []
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
        for row, flat, bounds in slices(texts) if model.languages else ():
            for i, share in enumerate(text_mixtures(model, flat, bounds)):
                found.append({model.languages[k]: float(share[k]) for k in np.flatnonzero(share > 0)} if letters[row + i] else {})
        found = found or [{}] * len(texts)
        top = [max(f, key=f.get) if f else UNKNOWN for f in found]
        return pa.StructArray.from_arrays(
            [pa.array(top, pa.string()), pa.array([f.get(t, 0.0) for f, t in zip(found, top, strict=True)], pa.float64()),
             pa.array([list(f.items()) for f in found], pa.map_(pa.string(), pa.float64()))],
            ["lang_pred", "score", "languages"])

    return identify(text.cast("string"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, languages)`` for every document; see :func:`language_of`."""
    return docs.select("doc_id", language_of(F.col("text"), model).alias("found")).select("doc_id", "found.*")
