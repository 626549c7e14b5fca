"""Scores the quality of texts with naive Bayes support vectors.

Each byte n-gram that a text contains counts as present once. Presences are
scaled by the log ratio of how common the n-gram is in good and in poor texts,
and a linear hinge-loss model is fitted on them by dual coordinate descent. A
logistic curve, fitted on margins of rows that the model did not see, turns
its margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.batches import map_texts, slices
from ledgerworks.llm.ngrams import hashed_ngrams, held_out, texts_of

#: Labelled documents that the model is fitted on, at most. Scoring covers every document.
SAMPLE_ROWS = 4_000
LENGTHS, BITS = (1, 2, 3, 4), 16
FEATURES = (1 << BITS) + 1
#: A text counts as good from this probability on.
THRESHOLD = 0.3


def present(text: str) -> np.ndarray:
    """The n-grams that a text has, each once. The last one stands for every word trigram of a single word."""
    seen = np.zeros(FEATURES, bool)
    seen[hashed_ngrams(text.encode(), LENGTHS, BITS)] = True
    words = text.split()
    seen[-1] = any(a == b == c for a, b, c in zip(words, words[1:], words[2:], strict=False))
    return np.flatnonzero(seen).astype(np.int32)


@dataclass
class SupportVectors:
    scale: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def fitted(cls, rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 12) -> SupportVectors:
        """Minimises the hinge loss one row at a time, each by the exact step of its own dual variable."""
        counts = np.ones((2, FEATURES))
        for row, is_good in zip(rows, good, strict=True):
            counts[int(is_good), row] += 1
        shares = np.log(counts / counts.sum(axis=1, keepdims=True))
        model = cls((shares[1] - shares[0]).astype(np.float32), np.zeros(FEATURES))
        values = [model.scale[row] / model.norm(row) for row in rows]
        sign, dual = np.where(good, 1.0, -1.0), np.zeros(len(rows))
        # The rarer class weighs as much as the other one.
        bound = cost * len(rows) / (2 * np.maximum(1, np.where(good, good.sum(), (~good).sum())))
        order = np.random.default_rng(0)
        for _ in range(passes):
            for i in order.permutation(len(rows)):
                slack = 1 - sign[i] * (model.weights[rows[i]] @ values[i] + model.bias)
                new = min(max(dual[i] + slack / 2, 0.0), bound[i])  # 2: a row of length 1, and the bias
                if new != dual[i]:
                    step = (new - dual[i]) * sign[i]
                    model.weights[rows[i]] += step * values[i]
                    model.bias += step
                    dual[i] = new
        return model

    def norm(self, row: np.ndarray) -> float:
        return float(np.sqrt(self.scale[row] @ self.scale[row])) or 1.0

    def margin(self, row: np.ndarray) -> float:
        return float(self.weights[row] @ self.scale[row]) / self.norm(row) + self.bias

    def probability(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(present(text)) + self.offset, -30, 30))))


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability that a margin belongs to a good text, by Newton's method."""
    x, at = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        at = at + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * at)
    return float(at[0]), float(at[1])


def learn(texts: list[str], good: np.ndarray, folds: int = 3) -> SupportVectors:
    """Fits the model on all rows, and its curve on margins that each fold gets from the others."""
    rows = [present(t) for t in texts]
    if len(set(good.tolist())) < 2:  # nothing to tell apart: the share of good texts, or even odds without any row
        share = (good.sum() + 1) / (len(good) + 2)
        return SupportVectors(np.zeros(FEATURES), np.zeros(FEATURES), offset=float(np.log(share / (1 - share))))
    margins, fold = np.zeros(len(rows)), np.arange(len(rows)) % folds
    for k in range(folds):
        part = SupportVectors.fitted([r for r, f in zip(rows, fold, strict=True) if f != k], good[fold != k])
        margins[fold == k] = [part.margin(r) for r, f in zip(rows, fold, strict=True) if f == k]
    model = SupportVectors.fitted(rows, good)
    model.slope, model.offset = logistic_curve(margins, good)
    return model


def quality_model(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SupportVectors:
    """Learns from ``labels.quality`` (1 good, 0 poor, null ignored) of documents that are not held out."""
    chosen = (labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows))
    texts, good = texts_of(documents, chosen, "quality")
    return learn(texts, np.array(good, bool))


def quality_scores(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from a score of 0.3 on).

    Empty and null texts have no n-grams and get the score of the model's bias.
    """
    model = quality_model(documents, labels, sample_rows)

    def scored(texts: list[str]) -> dict[str, pa.Array]:
        return {"score": pa.array([model.probability(t) for t in texts], pa.float64())}

    return map_texts(documents, scored, "score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents, all columns kept, whose text scores at least 0.3."""
    model = quality_model(documents, labels, sample_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = pc.fill_null(part["text"], "").to_pylist()
                yield part.filter(pa.array([model.probability(t) >= THRESHOLD for t in texts], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
