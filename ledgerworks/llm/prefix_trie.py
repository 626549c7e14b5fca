"""A trie of all conversations: which beginnings they share, and what sharing them saves.

Conversations that begin with the same turns share the nodes of these turns, so
a cache, or a trainer that computes a prefix once, can tell what it gains.

Sums over subtrees come from time-forward processing. Nodes are sorted by level,
deepest first, and each sends its sums to its parent through a priority queue,
which hands them over when the parent's turn comes. This happens within shards,
whole subtrees of bounded size, at once; the few nodes above all shards follow.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.session import checkpointed

ROOT = bytes(16)
#: A subtree that more conversations pass than this share of all, and than FEWEST, is cut into several shards.
SHARE, FEWEST = 10_000, 100
#: Ids of conversations that are joined to one text before they are hashed.
IDS = 4096
#: Messages that a queue holds in memory.
HELD = 500_000

STEPS = "conv_id long, depth int, node binary, parent binary, chars long, ends boolean"
SUMS = ("node binary, parent binary, conv_id long, depth int, n_convs long, is_top boolean, n_children long, "
        "n_leaves long, saved_tokens long")
ENDS = "node binary, ends_sha256 string"
ARROW = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}


def batched(rows: Iterator[tuple], schema: str, size: int = 50_000) -> Iterator[pa.RecordBatch]:
    names, kinds = zip(*(column.split() for column in schema.split(", ")))
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, ARROW[kind]) for c, kind in zip(zip(*part), kinds)], names)


def values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


class SpillingQueue:
    """A priority queue that writes what it can't hold to sorted runs, which belong to its task and end with it."""

    def __init__(self, held: int = HELD):
        self.held, self.heap, self.runs, self.spilled = held, [], [], 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.held:
            self.heap.sort()
            run = self.stored(self.heap[self.held // 2:])
            del self.heap[self.held // 2:]
            self.spilled += 1
            heapq.heappush(self.runs, (next(run), self.spilled, run))

    @staticmethod
    def stored(items: list[tuple]) -> Iterator[tuple]:
        file = TemporaryFile()
        for item in items:
            pickle.dump(item, file)
        file.seek(0)

        def read() -> Iterator[tuple]:
            with file:
                for _ in range(count):
                    yield pickle.load(file)

        count = len(items)
        return read()

    def pop_for(self, key: tuple) -> Iterator[tuple]:
        """Takes out the items that begin with ``key``, to which no smaller ones may be left."""
        while self.heap and self.heap[0][:len(key)] == key:
            yield heapq.heappop(self.heap)
        while self.runs and self.runs[0][0][:len(key)] == key:
            item, number, run = self.runs[0]
            following = next(run, None)
            if following is None:
                heapq.heappop(self.runs)
            else:
                heapq.heapreplace(self.runs, (following, number, run))
            yield item


def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that each conversation passes, from the root on. A node's id is a digest of all turns up to it."""
    def found() -> Iterator[tuple]:
        last, conversation, depth, node = None, None, 0, ROOT
        for conv_id, message, chars in values(batches):
            if conv_id != conversation:
                if last:
                    yield *last, True
                conversation, depth, node = conv_id, 0, ROOT
                last = conv_id, 0, ROOT, None, 0
            if message is not None:
                yield *last, False
                parent, depth = node, depth + 1
                node = hashlib.blake2b(parent + message, digest_size=16).digest()
                last = conv_id, depth, node, parent, chars
        if last:
            yield *last, True

    return batched(found(), STEPS)


def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the subtrees of nodes that come deepest first, then by id.

    Rows have the columns of ``SUMS``, the last three with what the node got
    from children elsewhere, and the length of the node's text. The parent of a
    top is elsewhere.
    """
    def found() -> Iterator[tuple]:
        queue = SpillingQueue()
        for node, parent, conv_id, depth, n_convs, is_top, children, leaves, saved, chars in values(batches):
            for *_, more_leaves, more_saved in queue.pop_for((-depth, node)):
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves, saved = leaves or 1, saved + (n_convs - 1) * chars
            if not is_top:
                queue.push((1 - depth, parent, leaves, saved))
            yield node, parent, conv_id, depth, n_convs, is_top, children, leaves, saved

    return batched(found(), SUMS)


def ends_hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows with the same node."""
    def found() -> Iterator[tuple]:
        for node, rows in groupby(values(batches), itemgetter(0)):
            digest = hashlib.sha256(next(rows)[1].encode())
            for _, ids in rows:
                digest.update(b"," + ids.encode())
            yield node, digest.hexdigest()

    return batched(found(), ENDS)


def conversation_steps(turns: DataFrame, conversation_ids: DataFrame | None) -> DataFrame:
    """A row for each conversation and node on its way. Texts are digested where they are read, and not shuffled."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    message = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.unhex(F.substring(message, 1, 32)).alias("message"),
                        F.length(text).cast("long").alias("chars"))
    if conversation_ids is not None:
        rows = rows.unionByName(conversation_ids.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    order = "conv_id", F.col("message").isNotNull(), F.asc_nulls_first("turn"), "message"
    return (rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "message", "chars").mapInArrow(steps, STEPS))


def subtree_sums(passed: DataFrame, nodes: DataFrame) -> DataFrame:
    """The columns of ``SUMS`` for every node: first for shards, then for the nodes above them."""
    nothing = [F.lit(0).cast("long").alias(name) for name in ("n_children", "n_leaves", "saved_tokens")]
    deepest_first = F.desc("depth"), F.asc("node")
    most = max(FEWEST, (nodes.agg(F.max("n_convs")).first()[0] or 0) // SHARE)
    above, within = nodes.where(F.col("n_convs") > most), nodes.where(F.col("n_convs") <= most)
    shards = (passed.join(above.select("node"), "node", "left_anti")
              .groupBy("conv_id").agg(F.min_by("node", "depth").alias("shard")))
    sums = checkpointed(
        within.join(shards, "conv_id").repartition("shard").sortWithinPartitions(*deepest_first)
        .select("node", "parent", "conv_id", "depth", "n_convs", F.col("node") == F.col("shard"), *nothing, "chars")
        .mapInArrow(summed, SUMS))
    given = sums.where("is_top").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    top_sums = (above.join(given, "node", "left").repartition(1).sortWithinPartitions(*deepest_first)
                .select("node", "parent", "conv_id", "depth", "n_convs", F.col("depth") == 0,
                        *(F.coalesce(name, F.lit(0).cast("long")) for name in ("children", "leaves", "saved")), "chars")
                .mapInArrow(summed, SUMS))
    return sums.unionAll(top_sums)


def prefix_trie(turns: DataFrame, conversation_ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, from the empty one (depth 0) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by
    ``turn``, null first; those that share one, repeated rows too, are turns of
    their own, in an order that depends on what they say. A null role or text is
    an empty one; rows without ``conv_id`` belong to no conversation.
    ``conversation_ids`` adds conversations that may have no turns.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth``,
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (ends of branches in the subtree), ``saved_tokens`` (characters
    of the subtree that need no second reading, since conversations share them)
    and ``ends_sha256``, the digest of the ids of conversations that end here.
    """
    passed = checkpointed(conversation_steps(turns, conversation_ids))
    nodes = checkpointed(passed.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *(F.first(name).alias(name) for name in ("parent", "depth", "chars"))))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    ends = (passed.where("ends").groupBy("node", F.floor(F.col("conv_id") / IDS).alias("part")).agg(ids.alias("ids"))
            .repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInArrow(ends_hashed, ENDS))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (subtree_sums(passed, nodes).join(parents, "parent", "left").join(ends, "node", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
