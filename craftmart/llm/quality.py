"""A quality score for texts from a factorisation machine.

A text becomes a short list of active features: its hashed words, weighted by how often they occur, and
bins of statistics of its structure and size.  The machine adds a weight for each feature and, for each
pair, the product of two short vectors.  All pairs together cost one pass, because
sum_{i<j} <v_i, v_j> x_i x_j = ((sum_i v_i x_i)^2 - sum_i (v_i x_i)^2) / 2, summed over the vectors' parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from craftmart.llm import arrays

BUCKETS = 1 << 16
RANK = 8
TRAINING_ROWS = 20_000
ACCEPT = 0.3


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts in a row, and where each text's features start."""
    data, offsets = arrays.flat(texts)
    starts, ends, first = arrays.word_spans(data, offsets)
    n, size = len(texts), np.diff(offsets)
    owner = np.repeat(np.arange(n), np.diff(first))
    words = arrays.span_hashes(data, starts, ends) % np.uint64(BUCKETS)
    keys, counts = np.unique(owner.astype(np.uint64) * np.uint64(BUCKETS) + words, return_counts=True)
    row, value = (keys // np.uint64(BUCKETS)).astype(np.int64), np.log1p(counts)
    norm = np.sqrt(np.bincount(row, value * value, minlength=n))
    stats = _statistics(data, offsets, starts, ends, first, np.bincount(row, minlength=n), size)
    at = np.concatenate([row, np.repeat(np.arange(n), len(stats))])
    feature = np.concatenate([(keys % np.uint64(BUCKETS)).astype(np.int64), np.stack(stats, axis=1).ravel()])
    x = np.concatenate([value / norm[row], np.full(n * len(stats), 0.5)]).astype(np.float32)
    order = np.argsort(at, kind="stable")
    return feature[order], x[order], np.concatenate([[0], np.cumsum(np.bincount(at, minlength=n))])


def _statistics(data, offsets, starts, ends, first, distinct, size) -> list[np.ndarray]:
    """Bins of each text's structure, each as a feature number of its own range after the word buckets."""
    def share(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[data])])
        return np.diff(sums[offsets]) / np.maximum(size, 1)

    code = np.arange(256)
    letter = ((code | 32) >= 97) & ((code | 32) <= 122) | (code >= 128)
    digit, space = (code >= 48) & (code <= 57), arrays.SPACE
    words = np.diff(first)
    length = np.bincount(np.repeat(np.arange(len(size)), words), ends - starts, minlength=len(size)) / np.maximum(words, 1)
    measures = [share(~letter & ~digit & ~space), share(digit), share((code >= 65) & (code <= 90)), share(code == 10),
                share(np.isin(code, [46, 44, 33, 63])), distinct / np.maximum(words, 1)]
    binned = [np.minimum(np.sqrt(m) * 32, 31) for m in measures] + [np.minimum(length, 31), np.minimum(np.log2(size + 1) * 1.5, 31)]
    return [BUCKETS + 32 * i + b.astype(np.int64) for i, b in enumerate(binned)]


FEATURES = BUCKETS + 32 * 8


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, feature: np.ndarray, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features; every row has some."""
        parts = self.factors[feature] * x[:, None]
        total, squares = np.add.reduceat(parts, first[:-1]), np.add.reduceat(parts * parts, first[:-1])
        linear = np.add.reduceat(self.weights[feature] * x, first[:-1])
        return 1 / (1 + np.exp(-(self.bias + linear + 0.5 * (total**2 - squares).sum(axis=1)).astype(np.float64)))

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 10, rate: float = 0.3, seed: int = 0):
        """Logistic loss by AdaGrad over small batches in a seeded order."""
        draw = np.random.default_rng(seed)
        share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
        model = cls(float(np.log(share / (1 - share))), np.zeros(FEATURES, np.float32), draw.normal(0, 0.05, (FEATURES, RANK)).astype(np.float32))
        seen = np.full((FEATURES, RANK + 1), 1e-3, np.float32)
        for _ in range(epochs if len(labels) else 0):
            for batch in np.array_split(draw.permutation(len(rows)), -(-len(rows) // 64)):
                feature, x = (np.concatenate([rows[i][k] for i in batch]) for k in (0, 1))
                sizes = np.array([len(rows[i][0]) for i in batch])
                first = np.concatenate([[0], np.cumsum(sizes)])
                error = np.repeat(model.scores(feature, x, first) - labels[batch], sizes).astype(np.float32)
                parts = model.factors[feature] * x[:, None]
                total = np.repeat(np.add.reduceat(parts, first[:-1]), sizes, axis=0)
                slope = np.column_stack([error * x, (error * x)[:, None] * (total - parts)])
                order = np.argsort(feature, kind="stable")
                own, begin = np.unique(feature[order], return_index=True)
                slope = np.add.reduceat(slope[order], begin) / len(batch)
                slope[:, 1:] += 1e-5 * model.factors[own]
                seen[own] += slope**2
                step = rate * slope / np.sqrt(seen[own])
                model.weights[own] -= step[:, 0]
                model.factors[own] -= step[:, 1:]
        return model


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.text_slices(batches, "text"):
        feature, x, first = _features(batch.column("text"))
        ends = pa.array(first.astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.ListArray.from_arrays(ends, pa.array(feature.astype(np.int32))),
                                          pa.ListArray.from_arrays(ends, pa.array(x))], names=["label", "feature", "x"])


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> FactorisationMachine:
    """Fit on at most ``most`` labelled rows, drawn by a hash of their id; the rest of ``labels`` is not used.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; rows with null are left out).  Without any label, every text scores 0.5.
    """
    drawn = labels.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "doc_id")
    found = rows.select(F.col("label").cast("double"), "text").mapInArrow(
        _feature_rows, "label double, feature array<int>, x array<float>").orderBy("label", "feature", "x").toArrow()
    lists = [[x.values.to_numpy() for x in found.column(c)] for c in ("feature", "x")]
    return FactorisationMachine.fit(list(zip(*lists)), found.column("label").to_numpy())


def _scored(batches: Iterator[pa.RecordBatch], model: FactorisationMachine) -> Iterator[pa.RecordBatch]:
    for batch in arrays.text_slices(batches, "text"):
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(*_features(batch.column("text"))))], names=["doc_id", "score"])


def score(docs: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row: the probability that a text is of good quality, from the text alone."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(lambda batches: _scored(batches, model), "doc_id long, score double")


def _accepted(batches: Iterator[pa.RecordBatch], model: FactorisationMachine, text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in arrays.text_slices(iter([batch]), text_col):
            yield part.filter(pa.array(model.scores(*_features(part.column(text_col))) >= ACCEPT))


def accepted(docs: DataFrame, model: FactorisationMachine, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``ACCEPT`` or more; a null text is judged and returned as empty."""
    return docs.mapInArrow(lambda batches: _accepted(batches, model, text_col), docs.schema)
