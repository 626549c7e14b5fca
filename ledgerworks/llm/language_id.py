"""Tells the language of texts by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed byte n-grams, scaled to length one. The
vectors of each language are clustered, since one language holds several kinds
of text, and a new text gets the language of the centroid with the highest
cosine. Texts further from every centroid than nearly all texts that it was
learned from are marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks.llm.batches import map_texts
from ledgerworks.llm.ngrams import hashed_ngrams, held_out, texts_of

#: Documents per language that the centroids are learned from, at most. Every document gets a language.
SAMPLE_ROWS = 700
CLUSTERS = 4
LENGTHS, BITS = (1, 2, 3), 13
#: The share of a centroid's own texts that may lie beyond its distance.
BEYOND = 0.005
UNKNOWN = "und"
NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha() and not chr(b).isspace())


def frequencies(text: str) -> np.ndarray:
    """The damped counts of a text's n-grams of letters and spaces. Capitals count as small letters."""
    letters = text.lower().encode().translate(None, NO_LETTERS)
    return np.log1p(np.bincount(hashed_ngrams(letters, LENGTHS, BITS), minlength=1 << BITS)).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def clustered(rows: np.ndarray, clusters: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by cosine, and the least cosine that belongs to each."""
    centres = [rows.mean(axis=0)]
    while len(centres) < min(clusters, len(rows)):  # the next one starts from the row that fits worst so far
        centres.append(rows[(rows @ unit(np.array(centres)).T).max(axis=1).argmin()])
    centres = unit(np.array(centres))
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = unit(np.array([rows[nearest == k].mean(axis=0) if (nearest == k).any() else c
                                 for k, c in enumerate(centres)]))
    closeness = rows @ centres.T
    nearest = closeness.argmax(axis=1)
    least = [np.quantile(closeness[nearest == k, k], BEYOND) if (nearest == k).any() else 1.0
             for k in range(len(centres))]
    return centres, np.array(least)


@dataclass
class Centroids:
    languages: list[str]
    rarity: np.ndarray
    centres: np.ndarray
    least: np.ndarray

    @classmethod
    def learned(cls, texts: list[str], languages: list[str]) -> Centroids:
        counts = np.array([frequencies(t) for t in texts], np.float32).reshape(len(texts), 1 << BITS)
        rarity = np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        rows, of = unit(counts * rarity), np.array(languages, object)
        names, centres, least = [], [np.empty((0, 1 << BITS))], [np.empty(0)]
        for name in sorted(set(languages)):
            own, limit = clustered(rows[of == name], CLUSTERS)
            names += [name] * len(own)
            centres.append(own)
            least.append(limit)
        return cls(names, rarity, np.concatenate(centres).astype(np.float32), np.concatenate(least))

    def nearest(self, text: str) -> tuple[str, float, bool]:
        """Language, cosine, and whether the text lies too far from everything known."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        closeness = self.centres @ unit(frequencies(text) * self.rarity)
        best = int(closeness.argmax())
        return self.languages[best], float(np.clip(closeness[best], 0, 1)), bool(closeness[best] < self.least[best])


def language_centroids(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Centroids:
    """Learns from documents with a language that are not held out, up to a number for each language."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (documents.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
              .select("doc_id", "lang", F.row_number().over(order).alias("place")).where(F.col("place") <= sample_rows))
    return Centroids.learned(*texts_of(documents, chosen, "lang"))


def languages(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A null text, or one without a letter, is ``und`` with a score of 0 and
    rejected. Any other text gets its nearest language, even if rejected.
    """
    centroids = language_centroids(documents, sample_rows)

    def told(texts: list[str]) -> dict[str, pa.Array]:
        name, score, rejected = zip(*map(centroids.nearest, texts), strict=True)
        return {"lang_pred": pa.array(name, pa.string()), "score": pa.array(score, pa.float64()),
                "rejected": pa.array(rejected, pa.bool_())}

    return map_texts(documents, told, "lang_pred string, score double, rejected boolean").select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
