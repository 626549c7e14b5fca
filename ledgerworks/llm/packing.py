"""Packs documents into training sequences, similar documents next to each other.

Each document becomes a vector of hashed tokens, projected to three
dimensions. A Hilbert curve through that space gives every document a place on
a line, near to those like it. All documents are lined up in that order and
cut every 4096 ids, so only the very last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.batches import slices, worker_table
from ledgerworks.llm.token_ids import TokenIds, id_type
from ledgerworks.session import checkpointed

SEQUENCE_IDS, DOCUMENT_END = 4096, 2
DIMENSIONS, DIMENSION_BITS = 3, 12
#: Documents with equal vectors, such as copies, are told apart by this many bits of their id's hash.
TIE_BITS = 26


@cache
def directions() -> np.ndarray:
    """A fixed random direction for each hashed token: its last 16 bits."""
    return np.random.default_rng(0).standard_normal((1 << 16, DIMENSIONS), np.float32)


def coordinates(ids: np.ndarray) -> np.ndarray:
    """A document's place in each dimension, from 0 to 2^12 - 1."""
    mean = directions()[ids & 0xFFFF].mean(axis=0)
    return np.clip((np.tanh(4 * mean) + 1) / 2 * (1 << DIMENSION_BITS), 0, (1 << DIMENSION_BITS) - 1).astype(np.int64)


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """How far along the Hilbert curve each point lies.

    From the largest cube to the smallest, the half that a point lies in
    mirrors or swaps the axes of all smaller cubes, so that the curve through
    each cube begins where the one before it ends.
    """
    axes = points.T.copy()
    for bit in (1 << b for b in range(DIMENSION_BITS - 1, 0, -1)):
        below = bit - 1
        for k in range(DIMENSIONS):
            upper = axes[k] & bit > 0
            swapped = np.where(upper, 0, (axes[0] ^ axes[k]) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axes[k] ^= swapped
    for k in range(1, DIMENSIONS):
        axes[k] ^= axes[k - 1]
    turned = np.zeros(len(points), np.int64)
    for bit in (1 << b for b in range(DIMENSION_BITS - 1, 0, -1)):
        turned ^= np.where(axes[-1] & bit > 0, bit - 1, 0)
    axes ^= turned
    keys = np.zeros(len(points), np.int64)
    for b in range(DIMENSION_BITS - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> b & 1
    return keys


def placed(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, its place on the curve, the number of its ids with the end id, and the ids in as few bits as hold them all."""
    width = id_type(tokenizer).newbyteorder("<")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids = [np.append(np.frombuffer(worker_table(TokenIds, tokenizer).of(t), "<u4"), DOCUMENT_END).astype(width)
                       for t in pc.fill_null(part["text"], "").to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "curve": hilbert_keys(np.array([coordinates(i) for i in ids])),
                    "doc_tokens": pa.array([len(i) for i in ids], pa.int64()),
                    "ids": pa.array([i.tobytes() for i in ids], pa.binary())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, curve long, doc_tokens long, ids binary")
    tie = F.xxhash64("doc_id").bitwiseAND(F.lit((1 << TIE_BITS) - 1))
    return rows.withColumn("place", F.shiftleft("curve", TIE_BITS).bitwiseOR(tie)).drop("curve")


def packed(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_IDS) -> DataFrame:
    """Pieces of documents with their place in sequences of ``length`` ids.

    ``doc_id``, ``start`` (in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (unsigned 32-bit
    integers). Null texts have only the end id. Rows that share a ``doc_id``,
    repeated rows too, are documents of their own.
    """
    spark, width = documents.sparkSession, id_type(tokenizer).newbyteorder("<")
    rows = checkpointed(placed(documents, tokenizer))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(rows.approxQuantile("place", [k / parts for k in range(1, parts)], 0.1 / parts)))
    stretch = F.size(F.filter(F.lit([int(b) for b in bounds]).cast("array<bigint>"), lambda b: b <= F.col("place")))
    rows = rows.withColumn("stretch", stretch)
    # Only sums of ids come to the driver: where each stretch of the curve starts.
    sizes = dict(rows.groupBy("stretch").agg(F.sum("doc_tokens")).collect())
    starts, total = {}, 0
    for k in sorted(sizes):
        starts[k], total = total, total + sizes[k]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, at = None, 0
        for batch in batches:
            for part in slices(batch, "ids"):
                pieces = []
                for doc_id, size, ids, k in zip(*(part[c].to_pylist() for c in ("doc_id", "doc_tokens", "ids", "stretch")),
                                                strict=True):
                    if k != current:
                        current, at = k, starts[k]
                    wide, start = np.frombuffer(ids, width).astype("<u4"), 0
                    while start < size:
                        sequence, offset = divmod(at, length)
                        taken = min(size - start, length - offset)
                        pieces.append((doc_id, start, taken, size, sequence, offset, wide[start:start + taken].tobytes()))
                        start, at = start + taken, at + taken
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces, strict=True), types,
                                                                                  strict=True)], names)

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    types = [pa.int64()] * 6 + [pa.binary()]
    return (rows.withColumn("doc_id", F.col("doc_id").cast("long")).repartitionById(parts, "stretch")
            .sortWithinPartitions("stretch", "place", "doc_id", "ids")
            .mapInArrow(cut, ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)))


def packing_report(documents: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces of all documents with a checksum of their ids instead of the ids."""
    return packed(documents, tokenizer).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                               "doc_tokens", "sequence_id", "offset")
