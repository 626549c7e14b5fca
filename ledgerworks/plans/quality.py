"""Data-quality reports on the ledger extracts, run before or beside the loads."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerworks import schemas as S
from ledgerworks.functions.codes import ACTIVE_CHAR_TYPE, PASSIVE_CHAR_TYPE
from ledgerworks.functions.dates import date_spine, lit_date
from ledgerworks.operators.dedup import distinct_rows, first_per_key
from ledgerworks.operators.legs import posting_legs
from ledgerworks.operators.versions import latest_version_on
from ledgerworks.plans.inputs import read
from ledgerworks.plans.rates import rate_calendar
from ledgerworks.session import checkpointed

QUARTER_START = dt.date(2018, 1, 1)
QUARTER_END = dt.date(2018, 3, 31)
SNAPSHOT_DAY = dt.date(2017, 12, 31)


def row_checks(spec: S.TableSpec) -> list[tuple[str, str, Column]]:
    """(rule, column, number of rows that break it) for every rule that a row can break on its own."""
    broken = ([("not_null", c, F.col(c).isNull()) for c in spec.not_null]
              + [("length", c, F.length(F.col(c)) > F.lit(n)) for c, n in spec.lengths.items()])
    return [(rule, col, F.count(F.when(cond, 1))) for rule, col, cond in broken]


def rows_sharing_keys(rows: DataFrame, spec: S.TableSpec) -> DataFrame:
    """One row: how many rows have a key that another row has too."""
    return (rows.groupBy(*spec.key).count().where(F.col("count") > 1)
            .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violating_rows")))


def constraint_violations(df: DataFrame, spec: S.TableSpec) -> DataFrame:
    """Violating row counts of one extract against its table's declared constraints.

    The extract is whole-row deduplicated first. Rules: ``not_null`` and
    ``length`` per column, ``key`` for rows whose key another row shares.
    """
    rows = distinct_rows(df)
    checks = row_checks(spec)
    parts = []
    if checks:
        counts = rows.agg(*[count.alias(f"c{i}") for i, (_, _, count) in enumerate(checks)])
        stack = ", ".join(f"'{rule}', '{col}', c{i}" for i, (rule, col, _) in enumerate(checks))
        parts.append(counts.selectExpr(f"stack({len(checks)}, {stack}) AS (rule, column_name, violating_rows)"))
    if spec.key:
        parts.append(rows_sharing_keys(rows, spec).select(
            F.lit("key").alias("rule"), F.lit(None).cast("string").alias("column_name"), "violating_rows"))
    if not parts:
        return df.sparkSession.createDataFrame(
            [], "table_name string, rule string, column_name string, violating_rows bigint")
    out = reduce(DataFrame.unionByName, parts)
    return (out.where(F.col("violating_rows") > 0)
            .select(F.lit(spec.name).alias("table_name"), "rule", "column_name",
                    F.col("violating_rows").cast("bigint").alias("violating_rows")))


def ledger_constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each ledger extract that would break a constraint of its table."""
    parts = [constraint_violations(read(spark, source_dir, spec.name), spec) for spec in S.LEDGER_EXTRACTS]
    return reduce(DataFrame.unionByName, parts)


POSTING_COLUMNS = ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"]


def duplicate_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posting rows stored more than once, with their number of copies."""
    p = read(spark, source_dir, "ft_posting_f")
    return (p.groupBy(*POSTING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def daily_posting_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control totals per operation day: stored and distinct rows, amount sums, null amounts."""
    p = read(spark, source_dir, "ft_posting_f")
    distinct = p.groupBy(*POSTING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return distinct.groupBy("oper_date").agg(
        F.sum("copies").cast("bigint").alias("stored_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum("credit_amount"), F.lit(0)).cast(S.SUM_MONEY).alias("credit_sum"),
        F.coalesce(F.sum("debet_amount"), F.lit(0)).cast(S.SUM_MONEY).alias("debet_sum"),
        F.count(F.when(F.col("credit_amount").isNull() | F.col("debet_amount").isNull(), 1))
         .cast("bigint").alias("null_amounts"))


def orphan_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posting legs whose account has no version valid on the posting date.

    Validity is decided once per distinct (account, day). The few invalid ones
    are written down first, so Spark knows their size and broadcasts them if
    it may; postings of busy accounts then stay where they are.
    """
    postings = distinct_rows(read(spark, source_dir, "ft_posting_f"))
    legs = posting_legs(postings, with_side=True).select(
        "oper_date", "side", "account_rk",
        F.when(F.col("side") == "credit", F.col("credit_amount")).otherwise(F.col("debet_amount")).alias("amount"))
    accounts = read(spark, source_dir, "md_account_d")
    keys = posting_legs(postings, amounts=False).distinct()
    valid = (keys.join(accounts, "account_rk")
             .where((F.col("data_actual_date") <= F.col("oper_date"))
                    & (F.col("oper_date") <= F.col("data_actual_end_date")))
             .select("account_rk", "oper_date").distinct())
    known = accounts.select("account_rk").distinct().withColumn("known", F.lit(True))
    invalid = checkpointed(keys.join(valid, ["account_rk", "oper_date"], "left_anti").join(known, "account_rk", "left"))
    return (legs.join(invalid, ["account_rk", "oper_date"])
            .select("oper_date", "side", "account_rk", "amount", F.coalesce("known", F.lit(False)).alias("known")))


def first_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate rows, first stored row per (data_actual_date, currency_rk)."""
    raw = read(spark, source_dir, "md_exchange_rate_d", with_order=True)
    return first_per_key(raw, ["data_actual_date", "currency_rk"])


def rate_coverage_gaps(spark: SparkSession, source_dir: str, start=QUARTER_START, end=QUARTER_END) -> DataFrame:
    """Days on which a quoted currency has no valid rate row, or its winning rate is NULL."""
    rates = first_rates(spark, source_dir)
    days = (rates.select("currency_rk").distinct()
            .select("currency_rk", F.explode(date_spine(lit_date(start), lit_date(end))).alias("on_date")))
    cal = rate_calendar(rates, start, end).withColumn("has_row", F.lit(True))
    joined = days.join(cal, ["currency_rk", "on_date"], "left")
    reason = (F.when(F.col("has_row").isNull(), F.lit("no_row"))
              .when(F.col("reduced_cource").isNull(), F.lit("null_rate")))
    return joined.select("currency_rk", "on_date", reason.alias("reason")).where(F.col("reason").isNotNull())


def overlapping_rate_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of rate versions of one currency whose inclusive ranges share a day.

    Each later version ``b`` finds the earlier versions still valid on its
    start day. Earlier versions are expanded over their days, clipped at the
    currency's last start (no later version can begin after it), so only
    overlapping pairs are ever formed.
    """
    rates = first_rates(spark, source_dir)
    last_start = rates.groupBy("currency_rk").agg(F.max("data_actual_date").alias("last_start"))
    a = (rates.join(last_start, "currency_rk")
         .select("currency_rk", F.col("data_actual_date").alias("first_start"),
                 F.col("data_actual_end_date").alias("first_end"), F.col("reduced_cource").alias("first_rate"),
                 F.explode(date_spine(F.col("data_actual_date"),
                                      F.least(F.coalesce("data_actual_end_date", "last_start"), F.col("last_start"))))
                  .alias("day")))
    b = rates.select("currency_rk", F.col("data_actual_date").alias("second_start"),
                     F.col("data_actual_end_date").alias("second_end"), F.col("reduced_cource").alias("second_rate"))
    pairs = a.join(b, (a["currency_rk"] == b["currency_rk"]) & (a["day"] == b["second_start"])
                   & (a["first_start"] < b["second_start"]))
    return pairs.select(a["currency_rk"], "first_start", "first_end", "first_rate", "second_start", "second_end",
                        "second_rate")


def account_version_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps, overlaps and type changes between consecutive versions, and non-Cyrillic types."""
    acc = distinct_rows(read(spark, source_dir, "md_account_d"))
    w = Window.partitionBy("account_rk").orderBy("data_actual_date")
    v = acc.select("account_rk", "data_actual_date", "char_type",
                   F.lag("data_actual_end_date").over(w).alias("prev_end"),
                   F.lag("char_type").over(w).alias("prev_type"),
                   F.lag("data_actual_date").over(w).alias("prev_start"))
    has_prev = F.col("prev_start").isNotNull()
    flags = F.array(
        F.when(has_prev & (F.col("data_actual_date") > F.date_add("prev_end", 1)), F.lit("gap")),
        F.when(has_prev & (F.col("data_actual_date") <= F.col("prev_end")), F.lit("overlap")),
        F.when(has_prev & ~F.col("char_type").eqNullSafe(F.col("prev_type")), F.lit("type_change")),
        F.when(~F.coalesce(F.col("char_type").isin(ACTIVE_CHAR_TYPE, PASSIVE_CHAR_TYPE), F.lit(False)),
               F.lit("bad_type")))
    return (v.select("account_rk", "data_actual_date", F.explode(flags).alias("anomaly"))
            .where(F.col("anomaly").isNotNull()).distinct())


def snapshot_account_mismatches(spark: SparkSession, source_dir: str, day=SNAPSHOT_DAY) -> DataFrame:
    """Snapshot rows without an account version, versions without a snapshot, currency mismatches."""
    snap = (distinct_rows(read(spark, source_dir, "ft_balance_f")).where(F.col("on_date") == lit_date(day))
            .select("account_rk", F.col("currency_rk").alias("snapshot_currency_rk"), F.lit(True).alias("in_snap")))
    acc = latest_version_on(distinct_rows(read(spark, source_dir, "md_account_d")), ["account_rk"],
                            "data_actual_date", "data_actual_end_date", day, open_end_null=False)
    acc = acc.select("account_rk", F.col("currency_rk").alias("account_currency_rk"), F.lit(True).alias("in_acc"))
    both = snap.join(acc, "account_rk", "full")
    issue = (F.when(F.col("in_acc").isNull(), F.lit("no_account"))
             .when(F.col("in_snap").isNull(), F.lit("no_snapshot"))
             .when(~F.col("snapshot_currency_rk").eqNullSafe(F.col("account_currency_rk")),
                   F.lit("currency_mismatch")))
    return (both.select("account_rk", issue.alias("issue"), "snapshot_currency_rk", "account_currency_rk")
            .where(F.col("issue").isNotNull()))
