"""Toxic passages by maximum-scoring segments.

Every word has a score: the log-odds of toxic against clean documents under a
Dirichlet prior, for words and word stems (their first letters) whose log-odds
are significant, and a small negative drift for all others. One scan over a text finds all its maximal
scoring segments. Under clean text the best segment of n words exceeds s by
chance about ``n * rate * exp(-decay * s)`` times (extreme-value law); a
logistic fit turns this expectation into the probability of a toxic label.

Null and empty texts have no segment and get the lowest score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.text import folded_words, slices

#: Labelled rows that a model is fitted on at most, chosen by a hash of doc_id.
SAMPLE_ROWS = 10_000
#: Lengths of the word stems that have scores of their own.
STEMS = range(3, 8)


def _features(raw: bytes) -> set[str]:
    """The word, marked by a final blank, and its stems."""
    word = raw.decode()
    return {word + " ", *(word[:n] for n in STEMS if len(word) > n)}


class _Scores(dict):
    """Score of each word met so far: the highest of its features, or 0."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) > 500_000:
            self.clear()
        score = self[word] = max((self.weights[f] for f in _features(word) & self.weights.keys()), default=0.0)
        return score


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of words and stems with the constants of the extreme-value law and of the logistic fit."""

    weights: dict[str, float]
    drift: float = 0.02
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 0.0
    intercept: float = -2.0

    @cached_property
    def _scores(self) -> _Scores:
        return _Scores(self.weights)

    def _scan(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        words = folded_words(text, digits=False)
        hits = [(i, s) for i, s in enumerate(map(self._scores.__getitem__, words)) if s]
        return len(words), maximal_segments(hits, self.drift)

    def segments(self, text: str) -> list[tuple[int, int, float]]:
        """Maximal scoring segments as (first word, word after the last, score)."""
        return self._scan(text)[1]

    def surprise(self, text: str) -> float:
        """-log10 of the expected number of chance segments as good as the best one."""
        words, found = self._scan(text)
        if not found:
            return 0.0
        best = max(score for _, _, score in found)
        return max(0.0, (self.decay * best - math.log(self.rate * words)) / math.log(10))

    def probability(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.intercept + self.slope * self.surprise(text)))))


def maximal_segments(hits: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence that is positive at ``hits`` only.

    Every other position scores ``-drift``. A stack keeps candidate segments
    with the running totals before and after them; a new segment absorbs
    earlier ones for as long as that raises its score.
    """
    stack: list[tuple[int, int, float, float]] = []  # first, end, total before, total after
    total, last = 0.0, 0
    for at, weight in hits:
        before = total - drift * (at - last)
        total, last = before + weight, at + 1
        first = at
        while stack:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= before:
                j -= 1
            if j < 0 or stack[j][3] >= total:
                break
            first, before = stack[j][0], stack[j][2]
            del stack[j:]
        stack.append((first, at + 1, before, total))
    return [(first, end, after - before) for first, end, before, after in stack]


def _sample(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Distinct labelled texts: one label per document, ``rows`` documents at most."""
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by ``rows``


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, significance: float = 5.0) -> ToxicityModel:
    """Fit the word scores and the calibration on at most ``sample_rows`` labelled rows.

    Without toxic or without clean rows every text gets the same low score.
    """
    sample = _sample(documents, labels, sample_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Counter(), Counter()
            sizes, docs = [0, 0], [0, 0]
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                found = folded_words(text or "", digits=False)
                words[toxic > 0].update(set().union(*map(_features, set(found))))
                docs[toxic > 0] += 1
                sizes[toxic > 0] += len(found)
            keys = [*words[0].keys() | words[1].keys()]
            yield pa.RecordBatch.from_pydict({
                "word": [None, "", *keys], "clean": [docs[0], sizes[0], *(words[0][w] for w in keys)],
                "toxic": [docs[1], sizes[1], *(words[1][w] for w in keys)],
            }, pa.schema([("word", pa.string()), ("clean", pa.int64()), ("toxic", pa.int64())]))

    counts = sample.mapInArrow(count, "word string, clean long, toxic long").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # Of the words only those that occur in several toxic documents can be significant.
    rows = counts.where("word is null or word = '' or toxic >= 3").collect()
    totals = {r["word"]: (r["clean"], r["toxic"]) for r in rows if not r["word"]}
    clean, toxic = totals.get(None, (0, 0))
    if not clean or not toxic:
        return ToxicityModel({})
    strength = 0.1 * (clean + toxic)  # documents that the prior counts for
    weights = {}
    for r in rows:
        if r["word"]:
            prior = strength * (r["clean"] + r["toxic"]) / (clean + toxic)
            a, b = r["toxic"] + prior, r["clean"] + prior
            others, clean_others = max(toxic + strength - a, 0.5), max(clean + strength - b, 0.5)
            odds = math.log(a / others) - math.log(b / clean_others)
            if odds / math.sqrt(1 / a + 1 / others + 1 / b + 1 / clean_others) >= significance:
                weights[r["word"]] = odds
    weights = _leading(sample, weights)
    words = max(1, totals[""][0])
    # exp(decay * score), averaged over clean words, must be 1; hits in clean text are taken as one at least.
    hits = sum(r["clean"] for r in rows if r["word"] in weights) + 1
    mean = sum(weights.values()) / max(1, len(weights))
    drift, rate = 0.02, hits / words
    decay = 1.0
    for _ in range(60):
        decay = math.log((1 - (1 - rate) * math.exp(-decay * drift)) / rate) / max(mean, 1e-9) if weights else 1.0
        decay = max(decay, 1e-3)
    model = ToxicityModel(weights, drift, decay, 1.0)

    def surprises(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "x": pa.array([model.surprise(t or "") for t in batch["text"].to_pylist()], pa.float64()),
                "toxic": batch["toxic"].cast(pa.int32())})

    points = sample.mapInArrow(surprises, "x double, toxic int").toPandas()
    slope, intercept = _logistic(points["x"].to_numpy(), (points["toxic"] > 0).to_numpy(float))
    return ToxicityModel(weights, drift, decay, 1.0, slope, intercept)


def _leading(sample: DataFrame, weights: dict[str, float]) -> dict[str, float]:
    """Drop words that owe their log-odds to the company of stronger ones.

    Each document counts for the strongest word or stem in it; one that leads
    documents of which half or more are clean goes.
    """

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [max(weights.keys() & set().union(*map(_features, set(folded_words(t or "", digits=False)))), key=lambda w: (weights[w], w), default=None)
                    for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(best, pa.string()), batch["toxic"].cast(pa.int32())], ["word", "toxic"])

    led = sample.mapInArrow(lead, "word string, toxic int").where("word is not null").groupBy("word").agg(
        F.avg((F.col("toxic") > 0).cast("int")).alias("share"))
    spurious = {r["word"] for r in led.where("share <= 0.5").collect()}
    return {word: score for word, score in weights.items() if word not in spurious}


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and intercept of a logistic regression, by Newton's method."""
    features, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        hessian = features.T @ (features * (p * (1 - p))[:, None]) + ridge * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (y - p) - ridge * beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def probability_column(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is labelled toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.probability(t or "") for part in slices(texts) for t in part.to_pylist()], pa.float64())

    return score.asNondeterministic()(text)


def passages_column(text: Column, model: ToxicityModel) -> Column:
    """Toxic passages: first word, word after the last, score; none for clean texts."""

    @F.arrow_udf("array<struct<first:int,end:int,score:double>>")
    def passages(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return pa.array([
            [{"first": a, "end": b, "score": s} for a, b, s in model.segments(t or "")]
            for part in slices(texts) for t in part.to_pylist()], kind)

    return passages.asNondeterministic()(text)
