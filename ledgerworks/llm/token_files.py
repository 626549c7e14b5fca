"""Writes token ids of all documents as Arrow files of equal-length sequences, and reads them back.

Each file holds record batches of two fixed-size-list columns, ``ids`` and
``mask``. As every sequence has the same length, a reader that maps the file
into memory gets any of them by its number without copying or decoding. The
documents follow each other by ``doc_id`` through the sequences of a file; a
second, small file lists where each one starts.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.batches import slices, worker_table
from ledgerworks.llm.token_ids import TokenIds, id_type

SEQUENCE_IDS, BATCH_SEQUENCES = 2048, 256
DOCUMENT_END = 2


class SequenceWriter:
    """Cuts a run of ids into sequences; the mask leaves out what fills up the last one."""

    def __init__(self, sink: pa.NativeFile, length: int, kind: np.dtype):
        self.length, self.rest, self.total = length, np.empty(0, kind), 0
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(kind), length),
                                 "mask": pa.list_(pa.bool_(), length)})
        self.file = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.total += len(ids)
        ids = np.concatenate([self.rest, ids])
        size = self.length * BATCH_SEQUENCES
        full = len(ids) // size * size
        for at in range(0, full, size):
            self._write(ids[at:at + size], size)
        self.rest = ids[full:]

    def _write(self, ids: np.ndarray, real: int) -> None:
        columns = (pa.array(ids), pa.array(np.arange(len(ids)) < real))
        self.file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns], schema=self.schema))

    def close(self) -> None:
        if len(self.rest):
            self._write(np.pad(self.rest, (0, -len(self.rest) % self.length)), len(self.rest))
        self.file.close()


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, length: int = SEQUENCE_IDS) -> list[tuple[int, int]]:
    """Writes the ids of every text, each with an end id, by ``doc_id``; returns each file's number and how many ids it has.

    ``folder`` is an address that all executors share (file, hdfs, s3 or gs).
    A file gets its name when it is complete, so a task that is lost or run
    twice leaves no broken or double file. Null texts have only the end id.
    Ids take as many bits as the tokenizer's largest one needs. Rows that share
    a ``doc_id``, repeated rows too, are documents of their own, by text.
    """
    width = id_type(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        task = TaskContext.get()
        name, unfinished = f"{base}/part-{task.partitionId():05d}", f".{task.taskAttemptId()}"
        index = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()})
        with (store.open_output_stream(f"{name}.arrow{unfinished}") as sink,
              store.open_output_stream(f"{name}.documents{unfinished}") as listed):
            sequences, places = SequenceWriter(sink, length, width), pa.ipc.new_file(listed, index)
            for batch in batches:
                for part in slices(batch):
                    ids = [np.append(np.frombuffer(worker_table(TokenIds, tokenizer).of(t), "<u4"), DOCUMENT_END)
                           for t in pc.fill_null(part["text"], "").to_pylist()]
                    sizes = np.array([len(i) for i in ids], np.int64)
                    places.write_batch(pa.record_batch([
                        part["doc_id"].cast(pa.int64()), pa.array(sequences.total + np.cumsum(sizes) - sizes),
                        pa.array(sizes)], schema=index))
                    sequences.add(np.concatenate(ids).astype(width))
            sequences.close()
            places.close()
        for kind in ("arrow", "documents"):
            store.move(f"{name}.{kind}{unfinished}", f"{name}.{kind}")
        yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "ids": [sequences.total]})

    rows = (documents.select("doc_id", F.col("text").cast("string")).repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text").mapInArrow(write, "part long, ids long").collect())
    return sorted((r.part, r.ids) for r in rows)


class SequenceReader:
    """Random access to the ids of a file by their place in the whole run."""

    def __init__(self, source: pa.NativeFile):
        self.file = pa.ipc.open_file(source)
        self.size = self.file.schema.field("ids").type.list_size * BATCH_SEQUENCES
        self.number, self.ids = -1, np.empty(0, np.uint32)

    def between(self, start: int, end: int) -> np.ndarray:
        parts = []
        while start < end:
            number, at = divmod(start, self.size)
            if number != self.number:
                self.number, self.ids = number, self.file.get_batch(number)["ids"].flatten().to_numpy()
            parts.append(self.ids[at:at + end - start])
            start += len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [self.ids[:0]])


def read_token_files(spark: SparkSession, folder: str, files: list[tuple[int, int]]) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``, as unsigned 32-bit integers, from files."""
    before = np.cumsum([0, *(size for _, size in files)]).tolist()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for place in (p for batch in batches for p in batch["id"].to_pylist()):
            name = posixpath.join(base, f"part-{files[place][0]:05d}")
            with store.open_input_file(f"{name}.arrow") as source, store.open_input_file(f"{name}.documents") as listed:
                sequences, places = SequenceReader(source), pa.ipc.open_file(listed)
                for k in range(places.num_record_batches):
                    rows = places.get_batch(k)
                    ids = [sequences.between(a, a + n).astype("<u4").tobytes()
                           for a, n in zip(rows["start"].to_pylist(), rows["n_tokens"].to_pylist(), strict=True)]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": rows["doc_id"], "start": pc.add(rows["start"], before[place]),
                        "n_tokens": rows["n_tokens"], "ids": pa.array(ids, pa.binary())})

    return spark.range(0, len(files), numPartitions=max(1, len(files))).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def token_file_report(documents: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Writes the token files and sums up, per document, what a reader finds in them."""
    files = write_token_files(documents, tokenizer, folder)
    return read_token_files(documents.sparkSession, folder, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
