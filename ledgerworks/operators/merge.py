"""Merging a batch into a stored table: upsert by key and top-up of new rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def null_safe_equal(left: DataFrame, right: DataFrame, cols: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def upsert_frame(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """New table state: stored rows whose key the batch lacks, plus every batch row.

    Batch rows win in full, NULLs included. One shuffle join on the key.
    """
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def new_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct batch rows that the target does not already hold (NULLs equal).

    A null-safe anti-join on every column; rows are distributed by their
    whole content, so a frequent key does not pile up in one task.
    """
    cols = target.columns
    b = batch.select(*cols).dropDuplicates()
    t = target.select(*cols).dropDuplicates()
    return b.join(t, null_safe_equal(b, t, cols), "left_anti")


def update_from(target: DataFrame, source: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Set ``columns`` of every target row from the source row with the same key.

    Like a correlated scalar subquery in an UPDATE: a key missing from the
    source sets NULL, and a key the source holds twice fails the job. One
    shuffle join on the key; the duplicate check rides on the same plan.
    """
    from pyspark.sql import functions as F

    counted = source.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(f"_new_{c}") for c in columns])
    joined = target.join(counted, keys, "left")
    several = F.coalesce(F.col("_n"), F.lit(0)) > 1
    out = [F.when(several, F.raise_error(F.lit("update source holds a key more than once")))
            .otherwise(F.col(f"_new_{c}")).cast(target.schema[c].dataType).alias(c)
           if c in columns else F.col(c) for c in target.columns]
    return joined.select(*out)
