"""Joins of raw rows with facts about their keys, when a few keys hold much of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.session import checkpointed

#: A key is heavy with more than this share of all rows, so there are never more heavy keys than this.
HEAVY_SHARE = 1000
#: Parts that the rows of a heavy key are dealt into.
PARTS = 100


def heavy_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The keys with more than a thousandth of all rows, a thousand at most. Reads ``rows`` twice."""
    share = F.col("count") * HEAVY_SHARE
    return checkpointed(rows.groupBy(*keys).count().where(share > rows.count()).select(*keys))


def join_facts(rows: DataFrame, facts: DataFrame, keys: list[str], heavy: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``facts``, which has at most one row per key.

    A plain shuffle join sends all rows of a key to one task. Here the rows of
    ``heavy`` keys (see ``heavy_keys``) are dealt into parts by their content,
    and their facts are there once for each part.
    """
    marked = F.broadcast(heavy.withColumn("_heavy", F.lit(True)))

    def dealt(frame: DataFrame, part: Column) -> DataFrame:
        return frame.join(marked, keys, "left").withColumn("_part", part).drop("_heavy")

    own_part = F.when(F.col("_heavy"), F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS))).otherwise(0).cast("int")
    all_parts = F.explode(F.sequence(F.lit(0), F.when(F.col("_heavy"), PARTS - 1).otherwise(0)))
    return dealt(rows, own_part).join(dealt(facts, all_parts), [*keys, "_part"], how).drop("_part")
