"""Hashed byte n-grams of whole texts, and bounded samples of labelled documents to learn from."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hashed_ngrams(text: bytes, lengths: tuple[int, ...], bits: int) -> np.ndarray:
    """The bucket, out of 2^bits, of every byte n-gram of a text, repeats included."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    found, code = [], np.zeros(len(data), np.uint32)
    for n in range(1, max(lengths) + 1):
        if len(data) < n:
            break
        code = code[:len(data) - n + 1] * np.uint32(0x01000193) + data[n - 1:] + np.uint32(1)
        if n in lengths:
            found.append((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def held_out() -> Column:
    """A fixed fifth of all documents, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def texts_of(documents: DataFrame, chosen: DataFrame, label: str) -> tuple[list[str], list]:
    """The texts and labels of a bounded choice of ids, brought to the driver, in the order of ids."""
    rows = (documents.select("doc_id", F.col("text").cast("string").alias("text"))
            .join(F.broadcast(chosen.select("doc_id", F.col(label).alias("label"))), "doc_id").toArrow())
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending"), ("label", "ascending")])
    return pc.fill_null(rows["text"], "").to_pylist(), rows["label"].to_pylist()
