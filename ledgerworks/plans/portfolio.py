"""Reports on the deal portfolio as a whole: what each client owes, and why departments' sums changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions.dates import lit_date
from ledgerworks.plans.deals import HOLIDAY_DAY, client_version_on_day, loan_holidays_active_on_day
from ledgerworks.plans.inputs import read
from ledgerworks.schemas import SUM_MONEY

YEAR_START, YEAR_END = dt.date(2020, 12, 31), dt.date(2021, 12, 31)


def state_on(day, owner: str) -> Column:
    """A deal's ``owner`` and ``total`` on a day, from its versions in one aggregate; null if it isn't in force.

    The latest version counts; of several, that with the greatest sum, then the smallest owner, nulls last.
    """
    in_force = lit_date(day).between(F.col("effective_from_date"), F.col("effective_to_date"))
    # Nulls are the smallest values of a maximum; bits turned over put the smallest owner first.
    rank = F.struct("effective_from_date", "deal_sum", F.bitwise_not(owner).alias("turned"))
    best = F.max(F.when(in_force, rank))
    return F.when(best.isNotNull(), F.struct(F.bitwise_not(best["turned"]).alias("owner"),
                                             F.coalesce(best["deal_sum"], F.lit(0)).alias("total")))


def total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(SUM_MONEY)


def client_credit_exposure(spark: SparkSession, source_dir: str, day=HOLIDAY_DAY) -> DataFrame:
    """What each client owes on a day, its share of the portfolio, and the part under a payment holiday.

    Deals without a client form a group of their own. Names come from the client version in force that day.
    """
    on_holiday = loan_holidays_active_on_day(spark, source_dir, day).select("deal_rk").distinct()
    deals = (read(spark, source_dir, "deal_info").groupBy("deal_rk").agg(state_on(day, "client_rk").alias("now"))
             .where("now IS NOT NULL").join(on_holiday.withColumn("paused", F.lit(True)), "deal_rk", "left"))
    clients = deals.groupBy(F.col("now.owner").alias("client_rk")).agg(
        F.count(F.lit(1)).alias("deals"), total(F.col("now.total")).alias("total_sum"),
        total(F.when(F.col("paused"), F.col("now.total"))).alias("holiday_sum"))
    portfolio = clients.agg(F.sum("total_sum").cast("double")).scalar()
    names = client_version_on_day(spark, source_dir, day).select("client_rk", "client_name", "client_type_cd")
    return clients.join(names, "client_rk", "left").select(
        "client_rk", "client_name", "client_type_cd", "deals", "total_sum", "holiday_sum",
        (F.col("total_sum").cast("double") / F.nullif(portfolio, F.lit(0.0))).alias("portfolio_share"))


def deal_portfolio_movements(spark: SparkSession, source_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Each department's portfolio on two days, and the movements that lead from one sum to the other.

    closing = opening + new - ended + moved in - moved out + changed
    """
    deals = read(spark, source_dir, "deal_info").groupBy("deal_rk").agg(
        state_on(start, "department_rk").alias("old"), state_on(end, "department_rk").alias("new"))
    stayed = F.col("old.owner").eqNullSafe(F.col("new.owner"))
    # A deal counts in the department that had it and in the one that has it.
    sides = deals.select(
        F.when(F.col("old").isNull() | F.col("new").isNull(), "one day").when(stayed, "stayed").otherwise("moved").alias("kind"),
        F.explode(F.array(F.struct(F.lit(False).alias("closing"), F.col("old").alias("deal")),
                          F.struct(F.lit(True).alias("closing"), F.col("new").alias("deal")))).alias("side")
    ).select("kind", "side.closing", "side.deal").where("deal IS NOT NULL")
    amount, closing = F.col("deal.total"), F.col("closing")

    def part(kind: str, at_end: bool) -> Column:
        return total(F.when((F.col("kind") == kind) & (closing == at_end), amount))

    return sides.groupBy(F.col("deal.owner").alias("department_rk")).agg(
        total(F.when(~closing, amount)).alias("opening_sum"),
        part("one day", True).alias("new_sum"), part("one day", False).alias("ended_sum"),
        part("moved", True).alias("moved_in_sum"), part("moved", False).alias("moved_out_sum"),
        total(F.when(F.col("kind") == "stayed", F.when(closing, amount).otherwise(-amount))).alias("changed_sum"),
        total(F.when(closing, amount)).alias("closing_sum"))
