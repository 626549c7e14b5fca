"""Analytical reports over the ledger: rankings, correspondence, exposure, sketches, samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerworks.functions.codes import ledger_prefix
from ledgerworks.functions.dates import lit_date
from ledgerworks.functions.money import money, rate_or_one, round8
from ledgerworks.operators.dedup import distinct_rows
from ledgerworks.operators.legs import posting_legs
from ledgerworks.operators.versions import latest_version_on, version_on, versions_per_key
from ledgerworks.plans import ledger
from ledgerworks.plans.inputs import LedgerTables, read
from ledgerworks.plans.rates import rate_calendar
from ledgerworks.schemas import MONEY

QUARTER_START = dt.date(2018, 1, 1)
QUARTER_END = dt.date(2018, 3, 31)
SEED_DATE = dt.date(2017, 12, 31)


def top_accounts_by_turnover(spark: SparkSession, source_dir: str, k: int = 100,
                             start=QUARTER_START, end=QUARTER_END) -> DataFrame:
    """The ``k`` accounts with the largest rouble turnover (debit plus credit) over a range.

    A per-account aggregate followed by a top-k (each partition keeps its own
    best ``k`` before the final merge), so nothing is globally sorted.
    """
    t = LedgerTables.read(spark, source_dir)
    turnover = ledger.account_turnover(t, start, end)
    per_account = turnover.groupBy("account_rk").agg(
        money(F.sum(F.col("debet_amount_rub") + F.col("credit_amount_rub"))).alias("turnover_rub"),
        F.count(F.lit(1)).cast("int").alias("days"))
    top = per_account.orderBy(F.col("turnover_rub").desc(), F.col("account_rk").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("turnover_rub").desc(), F.col("account_rk").asc()))
    return top.select(rank.cast("int").alias("turnover_rank"), "account_rk", "turnover_rub", "days")


def turnover_by_correspondence(spark: SparkSession, source_dir: str, start=QUARTER_START,
                               end=QUARTER_END) -> DataFrame:
    """Monthly rouble turnover per pair of debited and credited ledger accounts."""
    t = LedgerTables.read(spark, source_dir)
    postings = t.postings.where(F.col("oper_date").between(lit_date(start), lit_date(end)))
    accounts = t.accounts.withColumn("ledger", ledger_prefix(F.col("account_number")))
    versions = versions_per_key(accounts, ["account_rk"], "data_actual_date", "data_actual_end_date", start, end,
                                ["currency_rk", "ledger"])
    rates = rate_calendar(t.rates, start, end).withColumnRenamed("on_date", "oper_date")

    def with_side(rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with the ledger account and the rate of one side on their day."""
        account = f"{name}_account_rk"
        found = (rows.join(versions.withColumnRenamed("account_rk", account), account, "left")
                 .withColumn("version", version_on("oper_date"))
                 .select(*rows.columns, "version.currency_rk", F.col("version.ledger").alias(f"{name}_ledger")))
        return found.join(rates.withColumnRenamed("reduced_cource", f"{name}_rate"), ["currency_rk", "oper_date"], "left")

    # Sums come before each join, since a rate is the same all day: what is left of a busy account is one row for each
    # of its partners and days, then for each ledger account and day.
    pairs = postings.groupBy("oper_date", "debet_account_rk", "credit_account_rk").agg(
        F.count(F.lit(1)).alias("postings"), money(F.sum(F.coalesce("debet_amount", F.lit(0)))).alias("debet_amount"),
        money(F.sum(F.coalesce("credit_amount", F.lit(0)))).alias("credit_amount"))
    debited = (with_side(pairs, "debet")
               .groupBy("oper_date", "debet_ledger", "credit_account_rk").agg(
                   F.sum("postings").alias("postings"), money(F.sum("credit_amount")).alias("credit_amount"),
                   F.sum(F.col("debet_amount") * rate_or_one(F.col("debet_rate"))).alias("debet_rub")))
    rows = with_side(debited, "credit")
    month = F.trunc("oper_date", "month").alias("month_start")
    return rows.groupBy(month, "debet_ledger", "credit_ledger").agg(
        F.sum("postings").alias("postings"), round8(F.sum("debet_rub")).alias("debet_rub"),
        round8(F.sum(F.col("credit_amount") * rate_or_one(F.col("credit_rate")))).alias("credit_rub"))


def dormant_accounts(spark: SparkSession, source_dir: str, start=QUARTER_START, end=QUARTER_END) -> DataFrame:
    """Accounts open at the end of a range with no posting leg inside it, with their last earlier leg."""
    postings = read(spark, source_dir, "ft_posting_f")
    legs = posting_legs(postings, amounts=False)
    activity = legs.groupBy("account_rk").agg(
        F.max(F.when(F.col("oper_date").between(lit_date(start), lit_date(end)), F.lit(1))).alias("active"),
        F.max(F.when(F.col("oper_date") < lit_date(start), F.col("oper_date"))).alias("last_posting_date"))
    accounts = latest_version_on(read(spark, source_dir, "md_account_d"), ["account_rk"], "data_actual_date",
                                 "data_actual_end_date", end, open_end_null=False)
    joined = accounts.join(activity, "account_rk", "left")
    return (joined.where(F.col("active").isNull())
            .select("account_rk", "account_number", "last_posting_date"))


def _balances_until(spark: SparkSession, source_dir: str, end, keep: tuple[str, ...] = ()) -> DataFrame:
    """Daily balances from the day after the opening snapshot to ``end``, computed without storing a mart."""
    t = LedgerTables.read(spark, source_dir)
    turnover = ledger.account_turnover(t, QUARTER_START, end)
    seed = ledger.opening_balances(t, SEED_DATE)
    return ledger.balance_series(seed, turnover, t.accounts, QUARTER_START, end, keep=keep)


def currency_exposure_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily balances summed per account currency, in currency and in roubles."""
    rows = _balances_until(spark, source_dir, QUARTER_END, keep=("currency_rk",))
    return rows.groupBy("on_date", "currency_rk").agg(
        F.count(F.lit(1)).alias("accounts"),
        money(F.sum("balance_out")).alias("balance_out"),
        money(F.sum("balance_out_rub")).alias("balance_out_rub"))


def ledger_daily_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily rouble balance per five-digit ledger account, summed over its accounts."""
    rows = _balances_until(spark, source_dir, QUARTER_END, keep=("account_number",))
    return rows.groupBy("on_date", ledger_prefix(F.col("account_number")).alias("ledger_account")).agg(
        money(F.sum("balance_out_rub")).alias("balance_out_rub"),
        F.countDistinct("account_rk").alias("accounts"))


def approx_active_accounts_per_day(spark: SparkSession, source_dir: str, log_size: int = 14) -> DataFrame:
    """Estimated distinct accounts with a posting leg per operation day.

    A Theta sketch per day keeps up to 2^``log_size`` hashed accounts, so days
    with fewer are exact and larger ones are within about one percent.
    """
    legs = posting_legs(read(spark, source_dir, "ft_posting_f"), amounts=False)
    sketch = F.theta_sketch_agg("account_rk", log_size)
    return legs.groupBy("oper_date").agg(
        F.theta_sketch_estimate(sketch).cast("double").alias("active_accounts_est"))


def negative_balance_periods(spark: SparkSession, source_dir: str, start=QUARTER_START, end=QUARTER_END) -> DataFrame:
    """Unbroken runs of days on which an account closes below zero, for the accountant's daily control.

    A day at or above zero ends a run, and so does a day on which the account
    has no balance because it isn't valid.
    """
    below = (_balances_until(spark, source_dir, end).where("balance_out < 0")
             .where(F.col("on_date").between(lit_date(start), lit_date(end))))
    place = F.row_number().over(Window.partitionBy("account_rk").orderBy("on_date"))
    return (below.withColumn("run", F.date_sub("on_date", place)).groupBy("account_rk", "run").agg(
        F.min("on_date").alias("first_day"), F.max("on_date").alias("last_day"),
        F.count("*").cast("int").alias("days"), F.min("balance_out").alias("lowest_balance"),
        F.max_by("balance_out", "on_date").alias("last_balance")).drop("run"))


def approx_posting_amount_quantiles(spark: SparkSession, source_dir: str, start=QUARTER_START,
                                    end=QUARTER_END, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of credit amounts per month (rank error ~1/accuracy)."""
    p = distinct_rows(read(spark, source_dir, "ft_posting_f"))
    p = p.where(F.col("oper_date").between(lit_date(start), lit_date(end)) & F.col("credit_amount").isNotNull())
    q = F.percentile_approx("credit_amount", [0.5, 0.9, 0.99], accuracy)
    g = p.groupBy(F.trunc("oper_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("postings"), q.alias("q"))
    return g.select("month_start", "postings", *[F.col("q")[i].cast(MONEY).alias(n)
                                                 for i, n in enumerate(("p50", "p90", "p99"))])


def approx_heavy_accounts(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Accounts taking part in at least ``min_share`` of all posting legs, with their share."""
    postings = read(spark, source_dir, "ft_posting_f")
    total_legs = 2 * postings.count()
    legs = posting_legs(postings, amounts=False).groupBy("account_rk").agg(F.count(F.lit(1)).alias("legs"))
    share = F.col("legs") / F.lit(max(total_legs, 1))
    return legs.select("account_rk", share.cast("double").alias("share_est")).where(F.col("share_est") >= min_share)


def posting_audit_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                         seed: int = 20180101) -> DataFrame:
    """A reproducible sample of distinct postings, each kept with probability ``fraction``.

    The draw is a hash of the posting's own values and the seed, so the same
    postings are drawn whatever the partitioning or the order of the rows.
    """
    p = distinct_rows(read(spark, source_dir, "ft_posting_f"))
    bits = 2 ** 53
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in p.columns]), F.lit(bits)) / F.lit(float(bits))
    return p.where(u < F.lit(fraction))


def account_turnover_month(spark: SparkSession, source_dir: str, start=QUARTER_START, end=QUARTER_END) -> DataFrame:
    """Monthly turnover per account, in account currency and in roubles, from the daily turnover.

    The rouble figures are sums of the daily converted amounts, so each day
    keeps the rate in force that day. ``days`` counts days with a posting leg.
    """
    t = LedgerTables.read(spark, source_dir)
    daily = ledger.account_turnover(t, start, end)
    return daily.groupBy(F.trunc("on_date", "month").alias("month_start"), "account_rk").agg(
        money(F.sum("debet_amount")).alias("debet_amount"), money(F.sum("debet_amount_rub")).alias("debet_amount_rub"),
        money(F.sum("credit_amount")).alias("credit_amount"),
        money(F.sum("credit_amount_rub")).alias("credit_amount_rub"),
        F.count(F.lit(1)).cast("int").alias("days"))
