"""A Merkle tree over the documents of a data set, with a proof for every document.

Whoever holds the root can check that a document, with its metadata, is part of
the data set, from the document and the digests beside its path. Each source has
a tree of its own, and a tree over their roots ends in the root of the data set.

Only every ``STORED_EVERY``-th level is stored. A proof needs the levels between
them too: these are computed again from the stored nodes below, one aligned
subtree at a time, and never written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks.session import checkpointed

#: Nodes that share a parent.
ARITY = 16
#: Levels from one stored level to the next; a subtree between them has ARITY ** STORED_EVERY nodes at its foot.
STORED_EVERY = 2
SUBTREE = ARITY ** STORED_EVERY
#: What a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document: each field with its length before it, so that no two documents read the same."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    framed = [F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values]
    return F.sha2(F.concat(*(F.coalesce(f, F.lit("-")) for f in framed)).cast("binary"), 256)


def joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def hashed(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def placed(nodes: DataFrame, tree: str, *order: str) -> DataFrame:
    """Adds ``at``, a node's place in its tree from 0, and ``height``, the levels from it to the top.

    A global sort deals a large tree out to many tasks, and each task's first
    place in it follows from the counts of the tasks before.
    """
    rows = nodes.sort(tree, *order).withColumn("row", F.monotonically_increasing_id())
    rows = checkpointed(rows)  # a sort made anew could cut its ranges elsewhere
    task = F.shiftright("row", 33)
    runs = rows.groupBy(F.col(tree).alias("tree"), task.alias("task")).agg(
        F.min("row").alias("first"), F.count("*").alias("size"))
    before = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "task", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("size").over(Window.partitionBy("tree")).alias("nodes"))
    height = sum((F.col("nodes") > ARITY ** level).cast("int") for level in range(15))
    return checkpointed(rows.join(runs, F.col(tree).eqNullSafe(F.col("tree")) & (task == F.col("task")))
                        .select(*nodes.columns, (F.col("row") + F.col("shift")).alias("at"), height.alias("height")))


def subtrees(nodes: DataFrame, tree: str, *kept: str) -> DataFrame:
    """One row per aligned subtree: ``nodes``, its foot in order, and ``levels``, the digests of every level up to its top.

    ``kept`` are further columns that ``nodes`` carries along.
    """
    def parents(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / ARITY).cast("int"))
        return F.transform(runs, lambda run: hashed(joined(F.slice(level, run * ARITY + 1, ARITY))))

    foot = F.sort_array(F.collect_list(F.struct("at", "digest", *kept)))
    found = (nodes.groupBy(tree, F.floor(F.col("at") / SUBTREE).alias("place"))
             .agg(foot.alias("nodes"), F.first("height").alias("height"))
             .withColumn("level0", F.transform("nodes", lambda n: n["digest"])))
    for level in range(STORED_EVERY):
        below = F.col(f"level{level}")
        found = found.withColumn(f"level{level + 1}", F.when(F.col("height") > level, parents(below)).otherwise(below))
    levels = F.array(*(f"level{level}" for level in range(STORED_EVERY + 1)))
    return found.select(tree, "place", "height", "nodes", levels.alias("levels"))


def stored_levels(leaves: DataFrame, tree: str) -> list[DataFrame]:
    """The written levels of all trees, from the leaves to one node each: ``tree``, ``at``, ``height``, ``digest``.

    ``leaves`` has a place and a height, see ``placed``.
    """
    levels = [leaves]
    highest = leaves.agg(F.max("height")).first()[0] or 0
    for _ in range(-(-highest // STORED_EVERY)):
        tops = subtrees(levels[-1], tree).select(
            tree, F.col("place").alias("at"), F.greatest(F.col("height") - STORED_EVERY, F.lit(0)).alias("height"),
            F.col("levels")[STORED_EVERY][0].alias("digest"))
        levels.append(checkpointed(tops))
    return levels


def with_proofs(levels: list[DataFrame], tree: str, above: DataFrame, *kept: str) -> DataFrame:
    """The leaves with ``proof``: for each level up to the root, the digests ``left`` and ``right`` of the path, joined.

    ``above`` has the proof of each tree's top (``tree``, ``proof``). Goes from
    the top down; ``kept`` are columns of the leaves to return as well.
    """
    def beside(level: int, at: Column) -> Column:
        digests, at = F.col("levels")[level], (at / ARITY ** level).cast("int")
        start = at - at % ARITY
        return F.struct(joined(F.slice(digests, start + 1, at % ARITY)).alias("left"),
                        joined(F.slice(digests, at + 2, ARITY - 1 - at % ARITY)).alias("right"))

    def own(at: Column) -> Column:
        return F.slice(F.array(*(beside(level, at) for level in range(STORED_EVERY))), 1,
                       F.least(F.col("height"), F.lit(STORED_EVERY)))

    proofs = above.select(F.col(tree).alias("tree"), F.lit(0).cast("long").alias("top"), F.col("proof").alias("rest"))
    for depth, level in enumerate(reversed(levels[:-1]), 2):
        wanted = kept if depth == len(levels) else ()
        nodes = (subtrees(level, tree, *wanted)
                 .join(proofs, F.col(tree).eqNullSafe(F.col("tree")) & (F.col("place") == F.col("top")))
                 .select(tree, "height", "levels", "rest", F.explode("nodes").alias("node")))
        at = F.col("node.at") % SUBTREE
        found = nodes.select(tree, *(f"node.{name}" for name in ("at", "digest", *wanted)),
                             F.concat(own(at), "rest").alias("proof"))
        proofs = found.select(F.col(tree).alias("tree"), F.col("at").alias("top"), F.col("proof").alias("rest"))
    if len(levels) == 1:  # every tree is a single leaf
        found = (levels[0].join(proofs, F.col(tree).eqNullSafe(F.col("tree")))
                 .select(tree, "at", "digest", *kept, F.col("rest").alias("proof")))
    return found


def root_from(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to; anything but the data set's root shows tampering."""
    return F.aggregate(proof, digest, lambda below, beside: hashed(F.concat(beside["left"], below, beside["right"])))


def manifest(documents: DataFrame, claimed: Column | None = None) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot`` of its source, ``root`` and ``proof``, and the digest ``claimed`` for checking.

    A leaf covers ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``, any
    of them null; other columns are ignored. Leaves go by ``doc_id`` (null
    first), rows that share one by digest; each repeated row is a leaf. Documents
    without a source form a source. An empty table gives no rows.
    """
    claimed = leaf_digest() if claimed is None else claimed
    leaves = checkpointed(documents.select("doc_id", "source", leaf_digest().alias("digest"), claimed.alias("claimed")))
    levels = stored_levels(placed(leaves, "source", "doc_id", "digest"), "source")
    sources = stored_levels(placed(levels[-1].select("source", "digest", F.lit(0).alias("all")), "all", "source"), "all")
    root = sources[-1].select("all", F.col("digest").alias("root"))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    subroots = checkpointed(with_proofs(sources, "all", root.select("all", nothing.alias("proof")), "source")
                            .join(root, "all").select("source", F.col("digest").alias("subroot"), "root", "proof"))
    proven = with_proofs(levels, "source", subroots, "doc_id", "claimed")
    named = subroots.select(F.col("source").alias("of"), "subroot", "root")
    return proven.join(named, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", "claimed")


def proof_report(documents: DataFrame, claimed: Column | None = None) -> DataFrame:
    """Every document's place in the tree, and whether the proof leads from its ``claimed`` digest to the root.

    ``claimed`` defaults to the document's own digest; see ``leaf_digest`` for
    that of a changed copy, which must not be verified.
    """
    siblings = F.transform("proof", lambda beside: F.concat(beside["left"], beside["right"]))
    return (manifest(documents, claimed)
            .select("doc_id", "leaf", "subroot", "root", hashed(joined(siblings)).alias("proof_sha256"),
                    root_from(F.col("claimed"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
