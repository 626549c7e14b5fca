"""Row deduplication: whole-row, first stored row per key, and what dedup removes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that carry a row's storage position; see ``sources.extracts``.
ORDER_COLUMNS = ("_file", "_pos")


def storage_order(df: DataFrame) -> Column:
    """A sortable struct of the storage position columns of ``df``."""
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS])


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ORDER_COLUMNS]


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row dedup, NULLs equal; position columns are ignored and dropped."""
    return df.select(*data_columns(df)).dropDuplicates()


def distinct_with_copies(df: DataFrame, copies: str = "_copies") -> DataFrame:
    """Whole-row dedup that also counts, per kept row, how many stored rows it stands for."""
    return df.groupBy(*data_columns(df)).agg(F.count(F.lit(1)).alias(copies))


def first_per_key(df: DataFrame, keys: list[str], order: Column | None = None,
                  copies: str | None = None) -> DataFrame:
    """Keep, per key, the row that comes first by ``order`` (default: storage order).

    Implemented as a grouped ``min_by`` so that a key holding a large share of
    the rows is reduced map-side instead of sorted in one window task. NULL
    keys form one group, as in SQL ``GROUP BY``.
    """
    order = storage_order(df) if order is None else order
    cols = data_columns(df)
    payload = [c for c in cols if c not in keys]
    counted = [F.count(F.lit(1)).alias(copies)] if copies else []
    picked = (df.groupBy(*keys)
              .agg(F.min_by(F.struct(*[F.col(c) for c in payload]), order).alias("_row"), *counted)
              if payload else df.groupBy(*keys).agg(F.lit(None).alias("_row"), *counted))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in cols],
                         *([F.col(copies)] if copies else []))


def first_positions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Storage position of the first row of every key group."""
    return df.groupBy(*keys).agg(F.min(storage_order(df)).alias("_first")).select(
        *[F.col(f"_first.{c}").alias(c) for c in ORDER_COLUMNS])


def rows_removed_by_first_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every row except the first stored row of its key group.

    Positions are unique, so this is an anti-join on the position alone and
    never pairs rows within a group.
    """
    kept = first_positions(df, keys)
    return df.join(kept, list(ORDER_COLUMNS), "left_anti").select(*data_columns(df))
