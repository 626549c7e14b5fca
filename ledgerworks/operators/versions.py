"""Versioned dimensions: validity per day, latest version, as-of lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks.functions.dates import date_spine, lit_date


def explode_validity(df: DataFrame, start_col: str, end_col: str, range_start, range_end,
                     day_col: str = "on_date", grace_days: int = 0) -> DataFrame:
    """One row per version and day of [range_start, range_end] on which it is valid.

    A NULL end is open. ``grace_days`` extends each version past its end (used
    to reproduce a lenient reading of validity). Far-future ends are clipped
    to the range before any date arithmetic, so 9999-12-31 is safe. The output
    size is bounded by versions x days in the range.
    """
    lo, hi = lit_date(range_start), lit_date(range_end)
    end = F.coalesce(F.col(end_col), hi)
    if grace_days:
        end = F.when(end >= F.date_sub(hi, grace_days), hi).otherwise(F.date_add(end, grace_days))
    first = F.greatest(F.col(start_col), lo)
    last = F.least(end, hi)
    return (df.where(first <= last)
              .withColumn(day_col, F.explode(date_spine(first, last))))


def versions_per_key(df: DataFrame, key: list[str], start_col: str, end_col: str, range_start, range_end,
                     columns: list[str]) -> DataFrame:
    """One row per key with its versions that are valid in the range, as ``_versions``, clipped to it."""
    lo, hi = lit_date(range_start), lit_date(range_end)
    first, last = F.greatest(F.col(start_col), lo), F.least(F.coalesce(F.col(end_col), hi), hi)
    version = F.struct(F.col(start_col).alias("start"), first.alias("first"), last.alias("last"),
                       *[F.col(c) for c in columns])
    return df.where(first <= last).groupBy(*key).agg(F.collect_list(version).alias("_versions"))


def version_on(day_col: str) -> Column:
    """Of the ``_versions`` of a row (see ``versions_per_key``), the one valid on the row's day that started last, or null."""
    first = F.get("_versions", F.lit(0))
    valid = F.filter("_versions", lambda v: F.col(day_col).between(v["first"], v["last"]))
    latest = F.reduce(valid, F.get(valid, F.lit(0)),
                      lambda best, v: F.when(v["start"] > best["start"], v).otherwise(best))
    alone = (F.size("_versions") == 1) & F.col(day_col).between(first["first"], first["last"])
    return F.when(alone, first).otherwise(latest)


def latest_version_on(df: DataFrame, key: list[str], start_col: str, end_col: str, day,
                      open_end_null: bool = True) -> DataFrame:
    """The version valid on one day with the latest start, per key."""
    d = lit_date(day)
    upper = (F.col(end_col).isNull() | (F.col(end_col) >= d)) if open_end_null else (F.col(end_col) >= d)
    valid = df.where((F.col(start_col) <= d) & upper)
    cols = [c for c in df.columns if c not in key]
    return (valid.groupBy(*key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(start_col)).alias("_v"))
            .select(*key, *[F.col(f"_v.{c}").alias(c) for c in cols]))


def asof_fill(events: DataFrame, facts: DataFrame, key: str, event_day: str, fact_day: str,
              value_cols: list[str]) -> DataFrame:
    """Attach to each event the latest non-null fact values dated on or before it.

    An as-of join without a range join: events and facts are unioned, sorted
    per key by day (facts before events on the same day) and the last non-null
    value is carried forward. Each key's partition holds only its own facts
    and events, so a hot key costs no more than its number of distinct days.
    """
    ev = events.withColumn("_day", F.col(event_day)).withColumn("_kind", F.lit(1))
    fa = (facts.select(F.col(key), F.col(fact_day).alias("_day"), *[F.col(c) for c in value_cols])
               .withColumn("_kind", F.lit(0)))
    both = ev.unionByName(fa, allowMissingColumns=True)
    w = (Window.partitionBy(key).orderBy("_day", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = both.select(*[F.col(c) for c in both.columns if c not in value_cols],
                         *[F.last(c, ignorenulls=True).over(w).alias(c) for c in value_cols])
    return filled.where(F.col("_kind") == 1).drop("_day", "_kind")
