"""Reports that follow a quarter's close: the balance sheet, and a check against delivered snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions.codes import is_active
from ledgerworks.functions.dates import lit_date, report_period
from ledgerworks.functions.money import money
from ledgerworks.plans import ledger
from ledgerworks.plans.inputs import LedgerTables
from ledgerworks.plans.ledger_jobs import QUARTER_END, QUARTER_REPORT_DATES, QUARTER_START, SEED_DATE, quarter_marts
from ledgerworks.plans.reports import ledger_versions_on
from ledgerworks.schemas import SUM_MONEY

LEVELS = {"chapter": "chapter", "section": "section_number", "first_order": "ledger1_account", "ledger": "ledger_account"}


def balance_sheet(report: DataFrame, chart: DataFrame) -> DataFrame:
    """Assets and liabilities per month end at four levels, from chapters down to ledger accounts.

    ``report`` holds Form 101 rows; ``chart`` gives each ledger account of a
    ``to_date`` its ``section_number`` and ``ledger1_account``. Columns below
    a row's level are null, and so are values unknown to the chart: ``level``
    tells them apart.
    """
    active = is_active(F.col("characteristic"))
    columns = list(LEVELS.values())
    rows = report.join(chart, ["to_date", "ledger_account"], "left")

    def side(condition: Column, measure: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(measure))), F.lit(0)).cast(SUM_MONEY)

    # Each column that a level leaves out sets a bit, the last column the lowest one.
    names = F.create_map(*(F.lit(v) for k, name in enumerate(LEVELS) for v in ((1 << len(columns) - 1 - k) - 1, name)))
    return (rows.groupingSets([["to_date", *columns[:k + 1]] for k in range(len(columns))], "to_date", *columns)
            .agg(names[F.grouping_id().cast("int")].alias("level"),
                 side(active, "balance_in_total").alias("assets_in"), side(active, "balance_out_total").alias("assets_out"),
                 side(~active, "balance_in_total").alias("liabilities_in"),
                 side(~active, "balance_out_total").alias("liabilities_out"))
            .select("to_date", "level", *columns, "assets_in", "assets_out", "liabilities_in", "liabilities_out"))


def balance_sheet_quarter(spark: SparkSession, source_dir: str, report_dates=QUARTER_REPORT_DATES) -> DataFrame:
    """The balance sheet of each month end of the quarter, from its Form 101 reports."""
    marts = quarter_marts(spark, source_dir, report_dates)
    chart = None
    for _, to in map(report_period, report_dates):
        versions = ledger_versions_on(marts.t.ledger, to).select(
            lit_date(to).alias("to_date"), F.lpad(F.col("ledger_account").cast("string"), 5, "0").alias("ledger_account"),
            "section_number", "ledger1_account")
        chart = versions if chart is None else chart.unionByName(versions)
    return balance_sheet(marts.report(), chart)


def balance_snapshot_reconciliation(spark: SparkSession, source_dir: str, start=QUARTER_START, end=QUARTER_END,
                                    seed_date=SEED_DATE) -> DataFrame:
    """Every balance snapshot delivered in [start, end] beside the balance computed from postings.

    Amounts are in account currency. An account unknown or closed that day has no computed balance.
    """
    t = LedgerTables.read(spark, source_dir)
    snapshots = t.balances.where(F.col("on_date").between(lit_date(start), lit_date(end)))
    computed = ledger.balance_series(ledger.opening_balances(t, seed_date), ledger.account_turnover(t, start, end),
                                     t.accounts, start, end)
    return (snapshots.select("on_date", "account_rk", F.col("balance_out").alias("snapshot_balance"))
            .join(computed.select("on_date", "account_rk", F.col("balance_out").alias("computed_balance")),
                  ["on_date", "account_rk"], "left")
            .withColumn("difference", money(F.col("snapshot_balance") - F.col("computed_balance"))))
