"""A text quality classifier: a linear support vector machine on naive Bayes features.

The features say which byte n-grams a text has, each scaled by how much more often it occurs in good
than in bad texts (the log-count ratio). Weights minimise the hinge loss by dual coordinate descent.
A logistic curve fitted to texts kept out of that fit turns margins into scores from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.words import utf8_bytes

_BITS = 18


def _features(text: np.ndarray) -> np.ndarray:
    """The distinct hashed n-grams of one to four bytes of a text."""
    found, codes = [], np.zeros(len(text), np.uint64)
    for n in range(1, 5):
        codes = codes[: max(len(text) - n + 1, 0)] * np.uint64(257) + text[n - 1 :] + np.uint64(n)
        found.append((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS))
    seen = np.zeros(1 << _BITS, bool)
    seen[np.concatenate(found)] = True
    return np.flatnonzero(seen).astype(np.int32)


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The features of every text."""
    data, starts = utf8_bytes(texts)
    for a, b in zip(starts[:-1], starts[1:]):
        yield _features(data[a:b])


@dataclass
class QualityModel:
    """Feature weights, and the slope and shift of the logistic curve."""

    weights: np.ndarray
    slope: float
    shift: float

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / np.sqrt(len(features) or 1))

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.shift, -30, 30))))


def fit(features: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, rounds: int = 12, seed: int = 3) -> QualityModel:
    """Fit to texts' features and their 0/1 labels; a fifth of them only shapes the logistic curve."""
    size = 1 << _BITS
    if len(set(labels.tolist())) < 2:  # nothing to tell apart
        return QualityModel(np.zeros(size), 0.0, 30.0 if len(labels) and labels[0] else -30.0)
    draw = np.random.Generator(np.random.PCG64(seed))
    order = draw.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    counts = np.ones((2, size))
    for i in used:
        counts[int(labels[i])][features[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    weights, dual = np.zeros(size), np.zeros(len(labels))
    values = {i: ratio[features[i]] / np.sqrt(len(features[i]) or 1) for i in used}
    norms = {i: float(v @ v) for i, v in values.items()}
    share = np.bincount(labels.astype(int), minlength=2) / len(labels)
    for _ in range(rounds):
        for i in draw.permutation(used):
            sign = 1.0 if labels[i] else -1.0
            if norms[i]:
                step = (1 - sign * (weights[features[i]] @ values[i])) / norms[i]
                limit = cost / (2 * max(share[int(labels[i])], 1e-3))  # both labels weigh the same
                new = min(max(dual[i] + step, 0.0), limit)
                weights[features[i]] += (new - dual[i]) * sign * values[i]
                dual[i] = new
    model = QualityModel(weights * ratio, 1.0, 0.0)
    margins = np.array([model.margin(features[i]) for i in (held if len(held) else used)])
    truth = labels[held if len(held) else used].astype(float)
    at = np.array([1.0, 0.0])
    design = np.stack([margins, np.ones(len(margins))], axis=1)
    for _ in range(50):  # Newton steps with a little shrinkage, so that separable texts have an optimum
        guess = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        slope = design.T @ (guess - truth) + 0.01 * at
        bend = (design * (guess * (1 - guess))[:, None]).T @ design + 0.01 * np.eye(2)
        at = at - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return QualityModel(model.weights, max(float(at[0]), 1e-6), float(at[1]))


def train(docs: DataFrame, labels: DataFrame, max_texts: int = 6000) -> QualityModel:
    """Fit on at most ``max_texts`` labelled texts, chosen by hash.

    ``labels`` has ``doc_id`` and ``quality`` (1: good); rows without a label are not used. Only
    features reach the driver. Scoring always reads whole texts.
    """
    chosen = (
        labels.filter("quality IS NOT NULL").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [f.tobytes() for f in text_features(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(rows, pa.binary())], ["doc_id", "quality", "features"]
            )

    rows = (
        docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen.select("doc_id", F.col("quality").cast("int"))), "doc_id")
        .mapInArrow(extract, "doc_id long, quality int, features binary")
        .toArrow()
        .sort_by("doc_id")
    )
    features = [np.frombuffer(f, np.int32) for f in rows["features"].to_pylist()]
    return fit(features, rows["quality"].to_numpy())


def scored(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` for every document; null and empty texts have no features."""
    sent = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.slope, model.shift))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = QualityModel(*sent.value)
        for batch in batches:
            scores = np.array([judge.score(f) for f in text_features(batch.column(1))], np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

    return docs.select("doc_id", "text").mapInArrow(score, docs.select("doc_id").schema.add("score", "double").add("predicted", "integer"))
