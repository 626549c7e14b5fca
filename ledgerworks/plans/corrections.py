"""Corrects closed periods when postings turn up late or prove wrong, without closing them again.

A change of a few postings changes turnover only on their own accounts and
days. Balances are running sums of turnover, so their change is the running sum
of the change in turnover: it starts on the first such day and is carried
forward by the rules that carry balances. Everything else stays as stored.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks import schemas as S
from ledgerworks.functions.dates import lit_date, report_period
from ledgerworks.functions.money import money, round2
from ledgerworks.operators.dedup import data_columns, storage_order
from ledgerworks.operators.legs import posting_legs
from ledgerworks.operators.merge import null_safe_equal
from ledgerworks.plans import ledger, reports
from ledgerworks.plans.inputs import LedgerTables, read
from ledgerworks.plans.ledger_jobs import QUARTER_END, QUARTER_REPORT_DATES, QUARTER_START, open_marts, quarter_marts
from ledgerworks.plans.month_close import LedgerMarts
from ledgerworks.session import checkpointed

KEY = ["on_date", "account_rk"]
AMOUNTS = ledger.TURNOVER_COLUMNS[2:]

#: Figures of stored Form 101 rows that a correction changes, each with its old and its new value.
F101_CHANGE_F = S.TableSpec("dm", "dm_f101_change_f", T.StructType([
    *S.F101_SCHEMA.fields[:5], T.StructField("figure", T.StringType()), T.StructField("old_value", S.MONEY),
    T.StructField("new_value", S.MONEY)]))


@dataclass
class Changes:
    """What a set of postings changes in stored marts.

    ``turnover`` has a row for each account and day on which they have a leg,
    with the new amounts (null where the row goes) and the old ones (``old_*``,
    null where it is new). ``balances`` has what is to be added to balances.
    """

    turnover: DataFrame
    balances: DataFrame

    def days(self, changed: DataFrame) -> list[tuple[dt.date]]:
        return [tuple(r) for r in changed.select("on_date").distinct().collect()]

    def corrected_turnover(self, stored: DataFrame) -> DataFrame:
        new = self.turnover.where(F.col("debet_amount").isNotNull()).select(*ledger.TURNOVER_COLUMNS)
        return stored.join(self.turnover.select(*KEY), KEY, "left_anti").unionByName(new)

    def corrected_balances(self, stored: DataFrame) -> DataFrame:
        added = self.balances.select(*KEY, F.col("balance_out").alias("more"), F.col("balance_out_rub").alias("more_rub"))
        return stored.join(added, KEY, "left").select(
            *KEY, money(F.col("balance_out") + F.coalesce("more", F.lit(0))).alias("balance_out"),
            money(F.col("balance_out_rub") + F.coalesce("more_rub", F.lit(0))).alias("balance_out_rub"))


def changes_from(postings: DataFrame, marts: LedgerMarts, start, end) -> Changes:
    """What ``postings``, added to or taken out of those of a closed period, change in its marts.

    ``marts`` are the stored ones; their tables hold the postings as they are
    now. Reads the postings of the changed days only.
    """
    legs = posting_legs(postings.where(F.col("oper_date").between(lit_date(start), lit_date(end))))
    keys = checkpointed(legs.select(F.col("oper_date").alias("on_date"), "account_rk").distinct())
    days = [r.on_date for r in keys.select("on_date").distinct().collect()]
    now = marts.t.postings.where(F.col("oper_date").isin(days))
    native = ledger.native_turnover(now, start, end).join(keys, KEY, "left_semi")
    new = ledger.turnover_rows(native, marts.t, start, end)
    old = (marts.turnover().where(F.col("on_date").isin(days)).join(keys, KEY, "left_semi")
           .select(*KEY, *(F.col(a).alias(f"old_{a}") for a in AMOUNTS)))
    turnover = checkpointed(keys.join(new, KEY, "left").join(old, KEY, "left")
                            .select(*ledger.TURNOVER_COLUMNS, *(f"old_{a}" for a in AMOUNTS)))

    def moved(amount: str):
        return (round2(F.coalesce(amount, F.lit(0))) - round2(F.coalesce(f"old_{amount}", F.lit(0)))).alias(amount)

    accounts = marts.t.accounts.join(keys.select("account_rk").distinct(), "account_rk", "left_semi")
    nothing = marts.balances().where("false")
    carried = ledger.balance_series(nothing, turnover.select(*KEY, *(moved(a) for a in AMOUNTS)), accounts, start, end)
    return Changes(turnover, checkpointed(carried.where("balance_out != 0 or balance_out_rub != 0")))


def changed_figures(old: DataFrame, new: DataFrame) -> DataFrame:
    """Form 101 figures that differ between two states of the same periods, one per row."""
    def figures(report: DataFrame, value: str) -> DataFrame:
        return report.unpivot(row, [c for c in reports.F101_OUTPUT if c not in row], "figure", value)

    row = ["from_date", "to_date", "chapter", "ledger_account", "characteristic"]
    before, after = figures(old, "old_value"), figures(new, "new_value")
    both = before.join(after, null_safe_equal(before, after, [*row, "figure"]), "full")
    return (both.select(*(F.coalesce(before[c], after[c]).alias(c) for c in [*row, "figure"]), "old_value", "new_value")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def split_by_arrival(stored: DataFrame, report_date) -> DataFrame:
    """Distinct postings, with ``late``: whether one arrived after the close of the period before ``report_date``.

    ``stored`` carries its storage order. The period closes when the first
    posting of a later day is stored; a copy stored before that is in time.
    """
    start, end = report_period(report_date)
    closed = stored.where(F.col("oper_date") > lit_date(end)).agg(F.min(storage_order(stored))).first()[0]
    rows = stored.groupBy(*data_columns(stored)).agg(F.min(storage_order(stored)).alias("first"))
    after = F.lit(False) if closed is None else F.col("first") > F.struct(
        F.lit(closed[0]), F.struct(*(F.lit(part).cast("long") for part in closed[1])))
    return rows.select(*data_columns(stored),
                       (F.col("oper_date").between(lit_date(start), lit_date(end)) & after).alias("late"))


def late_posting_impact(spark: SparkSession, source_dir: str, report_date=QUARTER_REPORT_DATES[0]) -> DataFrame:
    """What postings that arrived after a month's close change in it, per account and day.

    The month is closed with the postings known by then. The result says which
    Form 101 row holds the account; that report's changed figures, old beside
    new, are stored in ``dm_f101_change_f``. The closed marts stay as they are.
    """
    start, end = report_period(report_date)
    postings = checkpointed(split_by_arrival(read(spark, source_dir, "ft_posting_f", with_order=True), report_date))
    marts = open_marts(spark, source_dir, "late")
    everything = replace(marts.t, postings=postings.drop("late"))
    marts.t = replace(marts.t, postings=postings.where(~F.col("late")).drop("late"))
    marts.month_close(report_date)
    marts.t = everything
    changes = changes_from(postings.where("late").drop("late"), marts, start, end)
    with marts.wh.logged_run("insert", F101_CHANGE_F.name, "late postings", start, end):
        report = reports.form_101(marts.t.ledger, marts.t.accounts, changes.corrected_balances(marts.balances()),
                                  changes.corrected_turnover(marts.turnover()), report_date)
        marts.wh.full_refresh(F101_CHANGE_F, changed_figures(marts.report(), report))
    return impact(changes, marts.t, end)


def impact(changes: Changes, t: LedgerTables, end) -> DataFrame:
    """Changes in roubles per account and day, with the Form 101 row of ``end`` that holds the account."""
    def change(amount: str):
        return money(F.coalesce(amount, F.lit(0)) - F.coalesce(f"old_{amount}", F.lit(0)))

    moved = changes.turnover.select(*KEY, change("debet_amount_rub").alias("debet_change"),
                                    change("credit_amount_rub").alias("credit_change"))
    carried = changes.balances.select(*KEY, F.col("balance_out_rub").alias("balance_change"))
    changed = ("debet_change", "credit_change", "balance_change")
    return (moved.join(carried, KEY, "full")
            .select(*KEY, *(money(F.coalesce(c, F.lit(0))).alias(c) for c in changed))
            .where(" or ".join(f"{c} != 0" for c in changed))
            .join(reports.rows_of_accounts(t.ledger, t.accounts, end), "account_rk", "left")
            .select(*KEY, "ledger_account", "characteristic", *changed))


def reviewed_as_bad(postings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct postings that some review found bad, whatever others say.

    ``postings`` may hold copies: the few bad ones are cheaper to rid of them than all.
    """
    columns = postings.columns
    bad = reviews.where("is_bad").select(*columns).dropDuplicates()
    return postings.join(bad, null_safe_equal(postings, bad, columns), "left_semi").dropDuplicates()


def correct(marts: LedgerMarts, changes: Changes, report_dates) -> None:
    """Write changes to the stored marts and renew their Form 101 periods; only changed days are written again."""
    wh, start, end = marts.wh, report_period(report_dates[0])[0], report_period(report_dates[-1])[1]
    with wh.logged_run("update", f"{marts.TURNOVER.name},{marts.BALANCE.name}", "correct postings", start, end):
        for spec, stored, changed, corrected in (
                (marts.TURNOVER, marts.turnover(), changes.turnover, changes.corrected_turnover),
                (marts.BALANCE, marts.balances(), changes.balances, changes.corrected_balances)):
            days = changes.days(changed)
            if days:
                wh.replace_slices(spec, corrected(stored.where(F.col("on_date").isin([d for d, in days]))), days, gather=False)
        marts.fill_form_101(*report_dates)


def reverse_bad_postings(spark: SparkSession, source_dir: str, report_dates=QUARTER_REPORT_DATES) -> DataFrame:
    """Take postings that review found bad out of the closed quarter: marts and reports, with the balances that changed."""
    marts = quarter_marts(spark, source_dir, report_dates)
    bad = checkpointed(reviewed_as_bad(read(spark, source_dir, "ft_posting_f"), read(spark, source_dir, "posting_review")))
    marts.t = replace(marts.t, postings=marts.t.postings.join(
        bad, null_safe_equal(marts.t.postings, bad, bad.columns), "left_anti"))
    changes = changes_from(bad, marts, QUARTER_START, QUARTER_END)
    correct(marts, changes, report_dates)
    added = changes.balances.select(*KEY, F.col("balance_out").alias("more"), F.col("balance_out_rub").alias("more_rub"))
    return marts.balances().join(added, KEY).select(
        *KEY, money(F.col("balance_out") - F.col("more")).alias("stored_balance"),
        F.col("balance_out").alias("corrected_balance"),
        money(F.col("balance_out_rub") - F.col("more_rub")).alias("stored_balance_rub"),
        F.col("balance_out_rub").alias("corrected_balance_rub"))
