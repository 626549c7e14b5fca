"""Finds near-duplicate texts by SimHash fingerprints that differ in a few bits.

Fingerprints within a distance of 2r both lie within r of some value halfway.
So every distinct fingerprint is dealt to all values within r of it, and
whatever meets at a value is compared: no pair is missed, and a value never
gathers more fingerprints than lie within r of it. Linked fingerprints are
joined into components by repeated joins, never on the driver.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.batches import map_texts, worker_table
from ledgerworks.session import checkpointed

#: Words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE_WORDS, MAX_DISTANCE = 3, 2
SEED = 42


def fingerprint(text: str, words_each: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in over half of the shingles' hashes. Without a word it is zero."""
    words = text.encode().lower().split()  # of bytes: only A-Z become small, only ASCII white space splits
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(words_each)), strict=False) if len(words) > words_each else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` as a signed long. Null texts count as empty ones."""
    def made(texts: list[str]) -> dict[str, pa.Array]:
        worker_table.cache_clear()  # what an earlier operator left takes memory that the joins after this can use
        return {"fingerprint": pa.array(np.array([fingerprint(t, shingle_words) for t in texts], "<u8").view("<i8"))}

    return map_texts(documents, made, "fingerprint long")


def links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a`` < ``b`` that join all fingerprints within a distance of each other, directly or through others."""
    radius = (max_distance + 1) // 2
    flips = [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(64), k)]
    signed = np.array(flips, "<u8").view("<i8").tolist()
    # Each row becomes dozens, so even a small table is spread over all tasks first.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (distinct.repartition(tasks, "fingerprint").select("fingerprint", F.explode(F.lit(signed)).alias("flip"))
           .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
           .agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1))
    if max_distance == 2 * radius == 2:  # all that meet are that close to each other, so one of them links the rest
        pairs = met.select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
    else:
        pairs = met.select(F.explode("members").alias("a"), "members").select("a", F.explode("members").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return pairs.where((F.col("a") < F.col("b")) & close).distinct()


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked to, for nodes of ``pairs`` (``a``, ``b``).

    Each round links all neighbours of a node to the smallest one, first those
    above it and then those below it, until every node hangs on its root.
    """
    edges, before = checkpointed(pairs), None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        above = (both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b"))
        large = above.where("a < b").distinct()
        lowest = large.groupBy("b").agg(F.min("a").alias("least"))
        small = (large.join(lowest, "b").select("least", F.explode(F.array("a", "b")).alias("b"))
                 .where("least < b").select(F.col("least").alias("a"), "b").distinct())
        edges = checkpointed(small)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
        before = state


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` of its group.

    Empty and null texts share the fingerprint zero and so form a group. A
    repeated ``doc_id`` gets a row for each of its rows.
    """
    marked = checkpointed(fingerprints(documents, shingle_words))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = components(links(distinct, max_distance))
    roots = found.unionAll(found.select(F.col("root").alias("node"), "root").distinct())
    # Written down, so that joins with these read both sides from a shuffle: only then is a huge group split up.
    least = checkpointed(distinct.join(roots, F.col("fingerprint") == F.col("node")).groupBy("root")
                         .agg(F.min("first_id").alias("least_id")))
    linked = roots.join(least, "root").select("node", "least_id")
    named = checkpointed(distinct.join(linked, F.col("fingerprint") == F.col("node"), "left")
                         .select("fingerprint", F.coalesce("least_id", "first_id").alias("component_id")))
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                      max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents, all columns kept, without near copies: one row of each group stays, that with the smallest id.

    Rows may share an id or have none; those without one stay only if no row of their group has an id.
    """
    # Rows are told apart by a number of their own. It is written down, since a second reading could number them anew.
    rows = checkpointed(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")))
    key = F.struct(F.col("document.doc_id").isNull().alias("without_id"), "document.doc_id", "row")
    groups = near_duplicate_groups(rows.select(key.alias("doc_id"), "document.text"), shingle_words, max_distance)
    kept = groups.where("doc_id = component_id").select("doc_id.row")
    return rows.join(kept, "row", "left_semi").select("document.*")
