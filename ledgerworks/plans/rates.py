"""Exchange rates as a per-day calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.money import rate_or_one
from ledgerworks.operators.versions import explode_validity


def rate_calendar(rates: DataFrame, start, end) -> DataFrame:
    """The rate in force per currency and day of [start, end].

    Among rate rows valid on a day (start <= day, end NULL or >= day) the one
    with the latest start wins; its rate may be NULL. Days with no valid row
    are absent. The result has at most currencies x days rows, so it is a
    small dimension that adaptive execution broadcasts.
    """
    valid = explode_validity(rates, "data_actual_date", "data_actual_end_date", start, end)
    return (valid.groupBy("currency_rk", "on_date")
            .agg(F.max_by("reduced_cource", "data_actual_date").alias("reduced_cource")))


def rate_rows_per_day(rates: DataFrame, start, end) -> DataFrame:
    """Count and sum of coalesce(rate, 1) over all rate rows valid per currency and day."""
    valid = explode_validity(rates, "data_actual_date", "data_actual_end_date", start, end)
    return (valid.groupBy("currency_rk", "on_date")
            .agg(F.count(F.lit(1)).alias("rate_rows"),
                 F.sum(rate_or_one(F.col("reduced_cource"))).alias("rate_sum")))
