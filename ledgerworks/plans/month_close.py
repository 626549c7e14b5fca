"""Jobs that write the ledger marts: seed, daily turnover and balances, Form 101.

``LedgerMarts`` binds a warehouse to the ledger inputs. Every job replaces
the slices it owns (days or a report period), logs a start and an end event,
and is idempotent: rerunning it rewrites the same slices. A month close that
stopped part-way resumes from the first day without a finished run, using
the run log as its journal; a half-written slice is simply replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.dates import as_date, lit_date, report_period
from ledgerworks.plans import ledger, reports
from ledgerworks.plans.inputs import LedgerTables
from ledgerworks.schemas import DM_ACCOUNT_BALANCE_F, DM_ACCOUNT_TURNOVER_F, DM_F101_ROUND_F
from ledgerworks.sources.warehouse import Warehouse


def days_between(start, end) -> list[dt.date]:
    lo, hi = as_date(start), as_date(end)
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


class LedgerMarts:
    """Daily marts and the Form 101 report of one warehouse."""

    TURNOVER = DM_ACCOUNT_TURNOVER_F
    BALANCE = DM_ACCOUNT_BALANCE_F
    REPORT = DM_F101_ROUND_F

    def __init__(self, wh: Warehouse, tables: LedgerTables):
        self.wh = wh
        self.t = tables

    # -- marts as DataFrames -------------------------------------------------
    def turnover(self) -> DataFrame:
        return self.wh.table(self.TURNOVER).select(*ledger.TURNOVER_COLUMNS)

    def balances(self) -> DataFrame:
        return self.wh.table(self.BALANCE).select(*ledger.BALANCE_COLUMNS)

    def report(self) -> DataFrame:
        return self.wh.table(self.REPORT).select(*reports.F101_OUTPUT)

    # -- jobs ------------------------------------------------------------------
    def fill_turnover(self, start, end) -> None:
        """Turnover of every day in [start, end]; days without legs are cleared."""
        with self.wh.logged_run("insert", self.TURNOVER.name, "account turnover", start, end):
            rows = ledger.account_turnover(self.t, start, end)
            self.wh.replace_slices(self.TURNOVER, rows, [(d,) for d in days_between(start, end)], gather=False)

    def fill_opening_balances(self, seed_date) -> None:
        """The balance mart's seed slice from the snapshot of ``seed_date``."""
        with self.wh.logged_run("insert", self.BALANCE.name, "opening balances", seed_date, seed_date):
            rows = ledger.opening_balances(self.t, seed_date)
            self.wh.replace_slices(self.BALANCE, rows, [(as_date(seed_date),)])

    def fill_balances(self, start, end) -> None:
        """Balances of [start, end], carried from the mart's slice of the day before.

        Reads the turnover mart for the range, so turnover must be filled
        first. The previous day's slice is read before anything is written.
        """
        lo = as_date(start)
        with self.wh.logged_run("insert", self.BALANCE.name, "account balances", start, end):
            prev = self.balances().where(F.col("on_date") == lit_date(lo - dt.timedelta(days=1)))
            turnover = self.turnover().where(F.col("on_date").between(lit_date(start), lit_date(end)))
            rows = ledger.balance_series(prev, turnover, self.t.accounts, start, end)
            self.wh.replace_slices(self.BALANCE, rows, [(d,) for d in days_between(start, end)], gather=False)

    def fill_form_101(self, *report_dates) -> None:
        """Report periods, each replacing any earlier run of the same period, in one write."""
        periods = [report_period(d) for d in report_dates]
        first, last = min(p[0] for p in periods), max(p[1] for p in periods)
        with self.wh.logged_run("insert", self.REPORT.name, "form 101", first, last):
            rows = reports.form_101_periods(self.t.ledger, self.t.accounts, self.balances(), self.turnover(),
                                            report_dates)
            self.wh.replace_slices(self.REPORT, rows, periods)

    # -- month close -----------------------------------------------------------
    def _stopped_since(self, frm: dt.date, to: dt.date):
        """When the first close of a period began that no later one has completed; None if nothing is left to resume."""
        closes = self.wh.table("log_table").where(
            (F.col("action") == "month close") & (F.col("slice_start") == lit_date(frm))
            & (F.col("slice_end") == lit_date(to)))
        ended = closes.where("event = 'end'").agg(F.max("event_time").alias("ended"))
        return (closes.where("event = 'start'").join(ended, F.coalesce(F.col("event_time") > F.col("ended"), F.lit(True)))
                .agg(F.min("event_time")).first()[0])

    def _done_days(self, action_text: str, table: str, since) -> set[dt.date]:
        """Days that a step has finished since a time; none without one."""
        if since is None:
            return set()
        log = self.wh.table("log_table").where(F.col("event_time") >= F.lit(since))
        done = (log.where((F.col("event") == "end") & (F.col("table") == table)
                          & (F.col("query_text") == action_text))
                .select("slice_start", "slice_end").distinct().collect())
        days: set[dt.date] = set()
        for lo, hi in done:
            days.update(days_between(lo, hi))
        return days

    def month_close(self, report_date, seed_date=None, days_per_step: int | None = None) -> DataFrame:
        """Seed, daily turnover and balances of the period, then Form 101.

        After a close that stopped part-way, the steps it finished (per the
        run log) are not redone; the balance chain restarts at its first
        unfinished day. Any other close computes the whole period anew, with
        the postings that have arrived since.

        Balances are one step, the quickest way. ``days_per_step`` cuts them
        into several, so that a close that stops loses less.
        Returns the report period's rows.
        """
        frm, to = report_period(report_date)
        seed_day = as_date(seed_date) if seed_date else frm - dt.timedelta(days=1)
        period = days_between(frm, to)
        since = self._stopped_since(frm, to)
        with self.wh.logged_run("month close", self.REPORT.name, "month close", frm, to):
            if seed_day not in self._done_days("opening balances", self.BALANCE.name, since):
                self.fill_opening_balances(seed_day)
            todo = [d for d in period if d not in self._done_days("account turnover", self.TURNOVER.name, since)]
            if todo:
                self.fill_turnover(todo[0], todo[-1])
            done_bal = self._done_days("account balances", self.BALANCE.name, since)
            first_open = next((d for d in period if d not in done_bal), None)
            if todo and (first_open is None or todo[0] < first_open):
                first_open = todo[0]
            open_days = [d for d in period if first_open is not None and d >= first_open]
            for at in range(0, len(open_days), days_per_step or len(period)):
                step = open_days[at:at + (days_per_step or len(period))]
                self.fill_balances(step[0], step[-1])
            self.fill_form_101(report_date)
        return self.report().where((F.col("from_date") == lit_date(frm)) & (F.col("to_date") == lit_date(to)))
