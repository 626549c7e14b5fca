"""Runs a function over the texts of documents in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that a batch holds, unless a single text is longer.
BATCH_BYTES = 4_000_000


@lru_cache(maxsize=1)
def worker_table(kind: type, *arguments):
    """A table that a Python worker keeps from task to task, until another operator needs one of its own."""
    return kind(*arguments)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch between rows, so that the texts of each part have about ``size`` bytes."""
    ends = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch[column]), 0).cast("int64")).to_numpy()
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(ends.searchsorted(before + size, "right")))
        yield batch.slice(start, end - start)
        start = end


def map_texts(documents: DataFrame, measured: Callable[[list[str]], dict[str, pa.Array]], schema: str) -> DataFrame:
    """``doc_id`` and the columns that a function returns for a list of texts. Null texts are passed as empty ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = pc.fill_null(part["text"], "").to_pylist()
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"]} | measured(texts))

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, {schema}")
