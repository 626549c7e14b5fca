"""Daily ledger marts: account turnover, opening balances and daily balances.

All three are set-based: a date range is one plan, never a loop over days.

* Turnover sums each posting leg once, on its own date, per account and
  day, then converts to roubles at the rate in force that day.
* Balances carry yesterday's closing balance plus today's signed movement.
  Because every input is rounded to kopecks first, the carried balance is a
  running sum over an unbroken run of valid days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerworks.functions.codes import is_active
from ledgerworks.functions.dates import as_date, date_spine, lit_date
from ledgerworks.functions.money import from_kopecks, kopecks, money, to_rub
from ledgerworks.operators.legs import posting_legs
from ledgerworks.operators.versions import asof_fill, version_on, versions_per_key
from ledgerworks.plans.inputs import LedgerTables
from ledgerworks.plans.rates import rate_calendar

TURNOVER_COLUMNS = ["on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount",
                    "debet_amount_rub"]
BALANCE_COLUMNS = ["on_date", "account_rk", "balance_out", "balance_out_rub"]
RUNNING = DecimalType(30, 8)


def native_turnover(postings: DataFrame, start, end) -> DataFrame:
    """Credit and debit sums per account and day in account currency.

    ``postings`` must already be whole-row distinct. The date filter reaches
    the Parquet scan; the aggregation is partial (map-side), so a hot
    correspondent account is reduced before the shuffle.
    """
    lo, hi = lit_date(start), lit_date(end)
    legs = posting_legs(postings.where(F.col("oper_date").between(lo, hi)))
    return (legs.groupBy(F.col("oper_date").alias("on_date"), "account_rk")
            .agg(money(F.sum(F.coalesce("credit_amount", F.lit(0)))).alias("credit_amount"),
                 money(F.sum(F.coalesce("debet_amount", F.lit(0)))).alias("debet_amount")))


def account_currency(keys: DataFrame, balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attach the account currency in force on each (account_rk, on_date).

    The snapshot with the latest on_date <= day and a non-null currency wins,
    else the account version with the latest start <= day. Keys with neither
    are dropped.
    """
    facts = (balances.where(F.col("currency_rk").isNotNull())
             .select("account_rk", F.col("on_date").alias("fact_day"), F.col("currency_rk").alias("snap_cur"))
             .unionByName(accounts.select("account_rk", F.col("data_actual_date").alias("fact_day"),
                                          F.col("currency_rk").alias("ver_cur")), allowMissingColumns=True))
    filled = asof_fill(keys, facts, "account_rk", "on_date", "fact_day", ["snap_cur", "ver_cur"])
    return (filled.withColumn("currency_rk", F.coalesce("snap_cur", "ver_cur"))
            .where(F.col("currency_rk").isNotNull()).drop("snap_cur", "ver_cur"))


def account_turnover(t: LedgerTables, start, end) -> DataFrame:
    """Daily turnover mart rows for every day of [start, end] with a posting leg."""
    return turnover_rows(native_turnover(t.postings, start, end), t, start, end)


def turnover_rows(native: DataFrame, t: LedgerTables, start, end) -> DataFrame:
    """Turnover mart rows from sums in account currency: converted, and without accounts of unknown currency."""
    with_currency = account_currency(native, t.balances, t.accounts)
    rates = rate_calendar(t.rates, start, end)
    joined = with_currency.join(rates, ["currency_rk", "on_date"], "left")
    rate = F.col("reduced_cource")
    return joined.select(
        "on_date", "account_rk", "credit_amount", to_rub(F.col("credit_amount"), rate).alias("credit_amount_rub"),
        "debet_amount", to_rub(F.col("debet_amount"), rate).alias("debet_amount_rub"))


def opening_balances(t: LedgerTables, seed_date) -> DataFrame:
    """Seed rows of the balance mart: the snapshot of ``seed_date`` in roubles."""
    d = as_date(seed_date)
    snap = t.balances.where(F.col("on_date") == lit_date(d))
    rates = rate_calendar(t.rates, d, d)
    joined = snap.join(rates, ["currency_rk", "on_date"], "left")
    return joined.select(
        "on_date", "account_rk", money("balance_out").alias("balance_out"),
        F.when(F.col("balance_out").isNull(), F.lit(None).cast("decimal(23,8)"))
         .otherwise(to_rub(F.col("balance_out"), F.col("reduced_cource"))).alias("balance_out_rub"))


def version_changes(accounts: DataFrame, start, end, columns: list[str]) -> DataFrame:
    """Per account, the days of the range from which another version is valid, or none.

    ``version`` is the valid one with the latest start, null from a day without any.
    ``opens`` marks days that follow one without a version, and the first day of the range.
    """
    versions = versions_per_key(accounts, ["account_rk"], "data_actual_date", "data_actual_end_date", start, end, columns)
    days = F.array_distinct(F.flatten(F.transform("_versions", lambda v: F.array(v["first"], F.date_add(v["last"], 1)))))
    return (versions.select("account_rk", "_versions", F.explode(days).alias("on_date")).where(F.col("on_date") <= lit_date(end))
            .withColumn("day_before", F.date_sub("on_date", 1))
            .select("account_rk", "on_date", version_on("on_date").alias("version"),
                    (version_on("on_date").isNotNull() & version_on("day_before").isNull()).alias("opens")))


def balance_series(seed: DataFrame, turnover: DataFrame, accounts: DataFrame, start, end,
                   keep: tuple[str, ...] = (), amounts: tuple[str, ...] = ()) -> DataFrame:
    """Closing balances of every valid account on every day of [start, end].

    ``seed`` holds the balances of the day before ``start`` (account_rk,
    balance_out, balance_out_rub); ``turnover`` the mart rows of the range.
    An account not valid on the previous day restarts from 0, except on
    ``start`` where its seed applies. The sign of each day's movement follows
    the version valid that day; rouble balances are never revalued.
    ``keep`` names columns of that version to carry into the output, and
    ``amounts`` columns of the day's turnover, null on days without any.

    Balances change only on days with turnover or another version. These are
    carried along each account; the idle days between are filled in last, so
    that they are never shuffled or sorted.
    """
    lo, hi = lit_date(start), lit_date(end)
    zero = F.lit(0).cast("long")
    seeds = seed.select("account_rk", kopecks(F.col("balance_out")).alias("p"), kopecks(F.col("balance_out_rub")).alias("p_rub"))
    changes = version_changes(accounts, start, end, sorted({"char_type", *keep})).join(seeds, "account_rk", "left")

    def opening(p: str):
        return F.when(F.col("opens"), F.when(F.col("on_date") == lo, F.coalesce(p, zero)).otherwise(zero))

    changes = changes.select("account_rk", "on_date", F.lit(0).alias("kind"), F.struct("version").alias("state"),
                             opening("p").alias("p"), opening("p_rub").alias("p_rub"))
    moves = turnover.where(F.col("on_date").between(lo, hi)).select(
        "account_rk", "on_date", F.lit(1).alias("kind"), *amounts,
        (kopecks(F.col("debet_amount")) - kopecks(F.col("credit_amount"))).alias("m"),
        (kopecks(F.col("debet_amount_rub")) - kopecks(F.col("credit_amount_rub"))).alias("m_rub"))
    by_day = Window.partitionBy("account_rk").orderBy("on_date", "kind")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (changes.unionByName(moves, allowMissingColumns=True)
            .withColumn("version", F.last("state", ignorenulls=True).over(so_far)["version"])
            .withColumn("next_day", F.coalesce(F.lead("on_date").over(by_day), F.date_add(hi, 1))))
    valid = F.col("version").isNotNull()

    def running(m: str):
        signed = F.when(is_active(F.col("version.char_type")), F.col(m)).otherwise(-F.col(m))
        return F.coalesce(F.sum(F.when(valid, signed)).over(so_far), zero)

    def balance(p: str, total: str):
        """The total since the account last opened, on top of what it opened with."""
        return from_kopecks(F.col(total) + F.last(F.col(p) - F.col(total), ignorenulls=True).over(so_far))

    rows = (rows.withColumn("total", running("m")).withColumn("total_rub", running("m_rub"))
            .withColumn("balance_out", balance("p", "total")).withColumn("balance_out_rub", balance("p_rub", "total_rub")))
    # Of several rows of a day, the last one has the day's balance.
    return (rows.where(valid & (F.col("on_date") < F.col("next_day")))
            .withColumn("day", F.explode(date_spine(F.col("on_date"), F.date_sub("next_day", 1))))
            .select(F.col("day").alias("on_date"), "account_rk", "balance_out", "balance_out_rub",
                    *(F.col(f"version.{c}").alias(c) for c in keep),
                    *(F.when(F.col("day") == F.col("on_date"), F.col(a)).alias(a) for a in amounts)))


def balance_backfill(t: LedgerTables, seed_date, start, end) -> DataFrame:
    """Seed of ``seed_date`` carried over [start, end] with turnover computed on the fly."""
    seed = opening_balances(t, seed_date)
    turnover = account_turnover(t, start, end)
    return balance_series(seed, turnover, t.accounts, start, end)
