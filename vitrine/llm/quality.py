"""Quality classification by Naive Bayes support vectors.

A document is the set of its n-grams: single words, and runs of one to three
word shapes (kinds of the first and last characters, and whether the word
repeats the one before). Each indicator is scaled by the log ratio of its counts
in the two classes, counted over all labelled training documents; a linear
hinge-loss model over the scaled indicators is then fitted by dual coordinate
descent, and its margins are turned into probabilities on texts it has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.samples import held_out, per_class
from vitrine.llm.text_arrays import (
    byte_codes, gram_hashes, joined_bytes, listed, mixed, range_hashes, slices, word_bounds,
)
from vitrine.session import broadcast_if_small

BITS = 18
FEATURES = 1 << BITS
SAMPLE = 4000  # texts per class that the linear model is fitted on, at most
ROUNDS = 12
COST = 0.1
THRESHOLD = 0.7

_CODES = byte_codes(fold_case=True)
_IN_WORD = np.ones(256, bool)
_IN_WORD[[*b" \t\n\x0b\x0c\r"]] = False
#: Kinds of bytes: lower case and beyond ASCII 1, capitals 2, digits 3, each other sign its own.
_KIND = np.arange(256, dtype=np.uint64) + np.uint64(16)
_KIND[[*b"abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = 1
_KIND[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 2
_KIND[[*b"0123456789"]] = 3


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, in order of texts, and how many each has."""
    data, starts = joined_bytes(texts)
    begin, end, first = word_bounds(data, starts, _IN_WORD)
    words = range_hashes(_CODES[data], begin, end)
    kinds = _KIND[data]
    same = np.concatenate(([False], words[1:] == words[:-1]))
    shapes = mixed(kinds[begin] | kinds[np.minimum(begin + 1, end - 1)] << np.uint64(10)
                   | kinds[np.maximum(end - 2, begin)] << np.uint64(20) | kinds[end - 1] << np.uint64(30)
                   | same.astype(np.uint64) << np.uint64(40))
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    real = np.ones(len(words), bool)
    real[first[1:] - 1] = False  # borders
    keys = []
    for n, values in ((1, words), *((n, gram_hashes(shapes, n) + np.uint64(n)) for n in (1, 2, 3))):
        inside = real[:len(values)] & real[n - 1:][:len(values)] & (doc[:len(values)] == doc[n - 1:][:len(values)])
        keys.append(doc[:len(values)][inside] << BITS | (mixed(values[inside]) >> np.uint64(64 - BITS)).astype(np.int64))
    keys = np.unique(np.concatenate(keys))
    return (keys & (FEATURES - 1)).astype(np.int32), np.bincount(keys >> BITS, minlength=len(texts))


@dataclass
class QualityModel:
    """A weight per feature and the two numbers that turn a margin into a probability."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -40, 40)))


def _margins(weights: np.ndarray, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(weights[features], dtype=np.float64)))
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each class hold each feature, summed over the partition."""
    counts = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        label = batch.column("label").to_numpy(zero_copy_only=False)
        for a, b in slices(batch.column("text")):
            features, lengths = indicators(batch.column("text").slice(a, b - a))
            good = np.repeat(label[a:b] == 1, lengths)
            for side in (0, 1):
                counts[side] += np.bincount(features[good == side], minlength=FEATURES)
    held = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[0, held]), pa.array(counts[1, held])],
                                     names=["feature", "low", "high"])


def _listed_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column("text")):
            features, lengths = indicators(batch.column("text").slice(a, b - a))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(a, b - a), batch.column("label").slice(a, b - a),
                 listed(pa.array(features), lengths)], names=["doc_id", "label", "features"])


def dual_coordinate_descent(rows: list[np.ndarray], sign: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Weights of the scaled indicators that minimise the hinge loss with a squared norm."""
    weights, alpha = np.zeros(len(scale)), np.zeros(len(rows))
    norms = np.array([max(float(scale[r] @ scale[r]), 1e-9) for r in rows])
    cost = COST * len(rows) / 2 / np.maximum(np.where(sign > 0, (sign > 0).sum(), (sign < 0).sum()), 1)
    order = np.random.default_rng(42)
    for _ in range(ROUNDS):
        for i in order.permutation(len(rows)):
            r = rows[i]
            slack = 1 - sign[i] * (weights[r] @ scale[r])
            new = min(max(alpha[i] + slack / norms[i], 0.0), cost[i])
            if new != alpha[i]:
                weights[r] += (new - alpha[i]) * sign[i] * scale[r]
                alpha[i] = new
    return weights * scale


def _calibrated(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the margins, targets kept off 0 and 1."""
    n = np.array([(~good).sum(), good.sum()])
    target = np.where(good, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    x, theta = np.column_stack((margins, np.ones(len(margins)))), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -40, 40)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta = theta - np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * theta), -1, 1)
    return float(theta[0]), float(theta[1])


def train(labelled: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on ``labelled`` (doc_id, text, label 0 or 1).

    The ratios count every labelled document; the linear model sees at most
    ``sample`` documents of each class. With one class or none, every score is
    that class's smoothed share.
    """
    counts = labelled.select("text", "label").mapInArrow(
        _class_counts, "feature bigint, low bigint, high bigint").groupBy("feature").agg(
        F.sum("low").alias("low"), F.sum("high").alias("high")).toPandas()  # at most FEATURES rows
    low, high = np.ones(FEATURES), np.ones(FEATURES)
    low[counts["feature"]] += counts["low"]
    high[counts["feature"]] += counts["high"]
    ratio = np.log(high / high.sum()) - np.log(low / low.sum())
    ratio[(low == 1) & (high == 1)] = 0
    rows = per_class(labelled, "label", sample).select("doc_id", "label", "text").mapInArrow(
        _listed_features, "doc_id bigint, label int, features array<int>").toArrow()
    rows = rows.sort_by("doc_id").combine_chunks()
    good = rows.column("label").to_numpy() == 1
    if good.all() or not good.any():
        return QualityModel(np.zeros(FEATURES, np.float32), 0.0, float(np.log((good.sum() + 1) / ((~good).sum() + 1))))
    features = [np.asarray(x.values) for x in rows.column("features")]
    fold = np.arange(len(features)) % 4 == 3  # set aside for the probabilities
    seen = [f for f, out in zip(features, fold) if not out]
    weights = dual_coordinate_descent(seen, np.where(good[~fold], 1.0, -1.0), ratio)
    margins = np.array([weights[f].sum() for f in features])
    check = fold if good[fold].any() and not good[fold].all() else ~fold
    return QualityModel(weights.astype(np.float32), *_calibrated(margins[check], good[check]))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole text: doc_id and the probability ``score`` of good quality.

    Null and empty texts have no features and get the score of a zero margin.
    Rows are independent of each other; only doc_id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                margins = _margins(shared.value.weights, *indicators(batch.column("text").slice(a, b - a)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(shared.value.probability(margins))],
                    names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labels outside the held-out quarter and score all documents.

    Columns: doc_id, held_out, score, predicted (1 from a score of 0.7 on).
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select(
        F.col("doc_id").cast("bigint"), F.col("quality").cast("int").alias("label"))
    labelled = docs.select(F.col("doc_id").cast("bigint"), "text").join(broadcast_if_small(known), "doc_id")
    return quality_scores(docs, train(labelled)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
