"""Run audit: one row per job run from the start and end events of the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.plans.ingest import LEDGER_EXTRACT_NAMES, load_batches
from ledgerworks.plans.ingest import _extract as extract_of
from ledgerworks.plans.inputs import LedgerTables
from ledgerworks.plans.month_close import LedgerMarts
from ledgerworks.schemas import LOG_TABLE
from ledgerworks.sources.warehouse import Warehouse


def run_audit_rows(log: DataFrame) -> DataFrame:
    """User, action, target table, query text, start, end and duration of every run.

    A run without an end event (still running or failed) has NULL end and
    duration.
    """
    g = log.groupBy("id").agg(
        F.min(F.when(F.col("event") == "start", F.col("event_time"))).alias("start_timestamp"),
        F.max(F.when(F.col("event") == "end", F.col("event_time"))).alias("end_timestamp"),
        F.first("username", ignorenulls=True).alias("username"),
        F.first("action", ignorenulls=True).alias("action"),
        F.first("table", ignorenulls=True).alias("table"),
        F.first("query_text", ignorenulls=True).alias("query_text"),
        F.first("database", ignorenulls=True).alias("database"))
    return g.select("id", "username", "action", "table", "query_text", "database", "start_timestamp",
                    "end_timestamp", (F.col("end_timestamp") - F.col("start_timestamp")).alias("duration"))


def run_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the ledger extracts and close January in a fresh warehouse, then audit its runs."""
    wh = Warehouse.scratch(spark, "audit")
    load_batches(wh, {n: extract_of(spark, source_dir, n) for n in LEDGER_EXTRACT_NAMES})
    LedgerMarts(wh, LedgerTables.from_warehouse(wh)).month_close("2018-02-01")
    return run_audit_rows(wh.table(LOG_TABLE))
