"""Streaming jobs: posting and deal loads, turnover and balance marts, breaks, latest rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks import schemas as S
from ledgerworks.functions.dates import lit_date
from ledgerworks.operators.dedup import first_per_key
from ledgerworks.operators.merge import new_rows
from ledgerworks.plans import ledger
from ledgerworks.plans.balances import corrected_opening
from ledgerworks.plans.deals import top_up
from ledgerworks.plans.inputs import LedgerTables
from ledgerworks.plans.month_close import LedgerMarts, days_between
from ledgerworks.sources.warehouse import Warehouse, bucket_of

QUARTER_START = dt.date(2018, 1, 1)
QUARTER_END = dt.date(2018, 3, 31)
SEED_DATE = dt.date(2017, 12, 31)
BUCKETS = 64

# Streaming state tables (besides the marts they maintain).
STREAM_POSTINGS = S.TableSpec("ds", "stream_ft_posting_f", S.FT_POSTING_F.schema, partition_by=("oper_date",))
RATE_FIRST_ROWS = S.TableSpec("ds", "stream_md_exchange_rate_d", S.MD_EXCHANGE_RATE_D.schema,
                              key=("data_actual_date", "currency_rk"))
BALANCE_ROWS = S.TableSpec(
    "rd", "stream_account_balance",
    T.StructType(S.ACCOUNT_BALANCE.schema.fields + [T.StructField("batch", T.IntegerType()),
                                                    T.StructField("bucket", T.IntegerType())]),
    partition_by=("batch", "bucket"))
# The streamed balance mart is partitioned by day and account bucket, so a
# late posting rewrites only the buckets of the accounts it touches. The count
# belongs to the stored table: with another one, old rows would stay behind.
BALANCE_BUCKETS = 4


def bucketed_balance_spec(buckets: int) -> S.TableSpec:
    return S.TableSpec(
        "dm", "dm_account_balance_f",
        T.StructType(list(S.DM_ACCOUNT_BALANCE_F.schema.fields)
                     + [T.StructField("account_bucket", T.IntegerType())]),
        partition_by=("on_date", "account_bucket"),
        bucket=("account_bucket", "account_rk", buckets))


class StreamingMarts(LedgerMarts):
    """Ledger marts kept current by streams: balances stored by day and account bucket."""

    def __init__(self, wh: Warehouse, tables: LedgerTables, buckets: int = BALANCE_BUCKETS):
        super().__init__(wh, tables)
        self.BALANCE = bucketed_balance_spec(buckets)


BALANCE_BREAKS = S.TableSpec(
    "dm", "balance_breaks",
    T.StructType([T.StructField("account_rk", T.LongType()), T.StructField("effective_date", T.DateType()),
                  T.StructField("account_in_sum", S.MONEY), T.StructField("expected_in_sum", S.MONEY),
                  T.StructField("bucket", T.IntegerType())]),
    partition_by=("bucket",))


def stream_path(source_dir: str, name: str) -> str:
    """A glob naming exactly the extract file ``<name>.parquet`` (a stream source must be a pattern or folder)."""
    return f"{source_dir.rstrip('/')}/{name}[.]parquet"


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None,
                with_order: bool = False) -> DataFrame:
    """Parquet files under ``path`` (a folder or a glob) as a stream, in file order.

    A batch holds all files that have arrived since the last one, or at most
    ``files_per_batch``. Each batch is compared with what is stored, so a
    backlog cut into many batches takes time with the square of its size.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(path)
    if with_order:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.struct(F.col("_metadata.file_modification_time").cast("long").alias("block"),
                                F.col("_metadata.row_index").alias("row")).alias("_pos"))
    return df


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _stream_dir(wh: Warehouse, name: str) -> str:
    return f"{wh.root}/_streams/{name}"


def _bucket(col: str = "account_rk"):
    return bucket_of(F.col(col), BUCKETS)


# -- postings and deals -------------------------------------------------------------
def store_new_postings(wh: Warehouse, batch: DataFrame, spec: S.TableSpec = S.FT_POSTING_F) -> list[dt.date]:
    """Append the distinct batch postings not stored yet; returns the days of all that the batch holds.

    The comparison reads only the stored days that the batch touches.
    """
    batch = batch.select(*spec.columns)
    days = [r[0] for r in batch.select("oper_date").distinct().collect()]
    stored = wh.table(spec).where(F.col("oper_date").isin(*[lit_date(d) for d in days]))
    wh.append(spec, new_rows(stored, batch))
    return days


def stream_load_postings_into(wh: Warehouse, source: str, files_per_batch: int | None = None) -> DataFrame:
    def handle(batch: DataFrame, batch_id: int) -> None:
        with wh.logged_run("insert", S.FT_POSTING_F.name, f"stream batch {batch_id}"):
            store_new_postings(wh, batch)

    run_until_caught_up(file_stream(wh.spark, source, S.FT_POSTING_F.schema, files_per_batch), handle,
                        _stream_dir(wh, "postings"))
    return wh.table(S.FT_POSTING_F)


def stream_load_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the posting extract into the postings table, each distinct posting stored once."""
    wh = Warehouse.scratch(spark, "stream")
    return stream_load_postings_into(wh, stream_path(source_dir, "ft_posting_f"))


def stream_deal_topup_into(wh: Warehouse, source: str, files_per_batch: int | None = None) -> DataFrame:
    def handle(batch: DataFrame, batch_id: int) -> None:
        top_up(wh, S.DEAL_INFO, batch)

    run_until_caught_up(file_stream(wh.spark, source, S.DEAL_INFO.row_schema, files_per_batch), handle,
                        _stream_dir(wh, "deals"))
    return wh.table(S.DEAL_INFO)


def stream_deal_topup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream deal rows into the deal table, never storing a row twice."""
    wh = Warehouse.scratch(spark, "stream")
    return stream_deal_topup_into(wh, stream_path(source_dir, "deal_info"))


# -- latest rates ------------------------------------------------------------------
def stream_latest_rates_into(wh: Warehouse, source: str, files_per_batch: int | None = None) -> DataFrame:
    key = list(RATE_FIRST_ROWS.key)

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = first_per_key(batch, key)
        unseen = first.join(wh.table(RATE_FIRST_ROWS).select(*key), key, "left_anti")
        wh.append(RATE_FIRST_ROWS, wh.staged(unseen))

    run_until_caught_up(file_stream(wh.spark, source, S.MD_EXCHANGE_RATE_D.schema, files_per_batch,
                                    with_order=True), handle, _stream_dir(wh, "rates"))
    return latest_rates(wh.table(RATE_FIRST_ROWS))


def latest_rates(first_rows: DataFrame) -> DataFrame:
    """Per currency, the counted rate row with the latest start."""
    return (first_rows.groupBy("currency_rk")
            .agg(F.max_by(F.struct("data_actual_date", "data_actual_end_date", "reduced_cource"),
                          "data_actual_date").alias("v"))
            .select("currency_rk", "v.data_actual_date", "v.data_actual_end_date", "v.reduced_cource"))


def stream_latest_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream rate rows; keep the first row per key and report the latest version per currency."""
    wh = Warehouse.scratch(spark, "stream")
    return stream_latest_rates_into(wh, stream_path(source_dir, "md_exchange_rate_d"))


# -- turnover and balances -------------------------------------------------------------
def _refresh_turnover_days(marts: LedgerMarts, days: list[dt.date], postings: DataFrame) -> None:
    """Recompute the given days of the turnover mart from the stored postings."""
    tables = LedgerTables(postings=postings, accounts=marts.t.accounts, balances=marts.t.balances,
                          rates=marts.t.rates, ledger=marts.t.ledger)
    lo, hi = min(days), max(days)
    day_set = [lit_date(d) for d in days]
    rows = ledger.account_turnover(tables, lo, hi).where(F.col("on_date").isin(*day_set))
    marts.wh.replace_slices(marts.TURNOVER, rows, [(d,) for d in days])


def _in_range(days, start, end) -> list[dt.date]:
    return sorted(d for d in days if start <= d <= end)


def stream_turnover_into(marts: LedgerMarts, source: str, start=QUARTER_START, end=QUARTER_END,
                         files_per_batch: int | None = None, with_balances: bool = False) -> None:
    """Keep the turnover mart (and optionally balances) current as postings arrive.

    Each batch stores its new distinct postings, recomputes the turnover of
    the days they touch, and, for balances, re-carries the accounts they
    touch from the earliest touched day to the end of the range. The first
    batch carries all accounts from the seed, if nothing has yet. What is
    touched follows from the batch, not from what was new in it: after a stop
    between the two writes, the repeated batch stores nothing but must still
    bring the marts up to date.
    """
    wh = marts.wh

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = _in_range(store_new_postings(wh, batch, STREAM_POSTINGS), start, end)
        if not days:
            return
        stored = wh.table(STREAM_POSTINGS).where(F.col("oper_date").isin(*[lit_date(d) for d in days]))
        with wh.logged_run("insert", marts.TURNOVER.name, "stream turnover", days[0], days[-1]):
            _refresh_turnover_days(marts, days, stored)
        if with_balances and not balances_carried(marts, start, end):
            marts.fill_balances(start, end)
        elif with_balances:
            accounts = (batch.where(F.col("oper_date").between(lit_date(start), lit_date(end)))
                        .select(F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("account_rk"))
                        .distinct())
            with wh.logged_run("insert", marts.BALANCE.name, "stream balances", days[0], end):
                recarry_accounts(marts, wh.staged(accounts), days[0], end)

    run_until_caught_up(file_stream(wh.spark, source, S.FT_POSTING_F.schema, files_per_batch), handle,
                        _stream_dir(wh, "turnover"))


def recarry_accounts(marts: LedgerMarts, accounts: DataFrame, start, end) -> None:
    """Recompute balances of ``accounts`` over [start, end]; other accounts' rows are kept.

    With a bucketed balance mart only the (day, bucket) partitions of the
    touched accounts are read and rewritten.
    """
    lo = start if isinstance(start, dt.date) else dt.date.fromisoformat(str(start))
    spec = marts.BALANCE
    days = days_between(lo, end)
    prev = (marts.balances().where(F.col("on_date") == lit_date(lo - dt.timedelta(days=1)))
            .join(accounts, "account_rk", "left_semi"))
    turnover = (marts.turnover().where(F.col("on_date").between(lit_date(lo), lit_date(end)))
                .join(accounts, "account_rk", "left_semi"))
    versions = marts.t.accounts.join(accounts, "account_rk", "left_semi")
    changed = ledger.balance_series(prev, turnover, versions, lo, end)
    stored = marts.wh.stored(spec).where(F.col("on_date").between(lit_date(lo), lit_date(end)))
    if spec.bucket:
        column, _, count = spec.bucket
        buckets = sorted(r[0] for r in accounts.select(bucket_of(F.col("account_rk"), count)).distinct().collect())
        stored = stored.where(F.col(column).isin(*buckets))
        slices = [(d, b) for d in days for b in buckets]
    else:
        slices = [(d,) for d in days]
    kept = stored.select(*ledger.BALANCE_COLUMNS).join(accounts, "account_rk", "left_anti")
    marts.wh.replace_slices(spec, kept.unionByName(changed), slices)


def stream_account_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream postings into the daily turnover mart of the quarter."""
    marts = LedgerMarts(Warehouse.scratch(spark, "stream"), LedgerTables.read(spark, source_dir))
    stream_turnover_into(marts, stream_path(source_dir, "ft_posting_f"))
    return marts.turnover()


def balances_carried(marts: LedgerMarts, start, end) -> bool:
    """Whether the run log has a finished run that carried all accounts over the range."""
    return not marts.wh.table("log_table").where(
        (F.col("event") == "end") & (F.col("table") == marts.BALANCE.name) & (F.col("query_text") == "account balances")
        & (F.col("slice_start") <= lit_date(start)) & (F.col("slice_end") >= lit_date(end))).isEmpty()


def start_balances(marts: LedgerMarts, seed_date=SEED_DATE, start=QUARTER_START, end=QUARTER_END) -> None:
    """Seed slice plus balances of every valid account, with the turnover stored so far."""
    marts.fill_opening_balances(seed_date)
    if not balances_carried(marts, start, end):
        marts.fill_balances(start, end)


def stream_account_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream postings into the turnover and balance marts; late postings re-carry later days."""
    marts = StreamingMarts(Warehouse.scratch(spark, "stream"), LedgerTables.read(spark, source_dir))
    marts.fill_opening_balances(SEED_DATE)
    stream_turnover_into(marts, stream_path(source_dir, "ft_posting_f"), with_balances=True)
    if not balances_carried(marts, QUARTER_START, QUARTER_END):  # no posting of the quarter has arrived
        marts.fill_balances(QUARTER_START, QUARTER_END)
    return marts.balances()


# -- balance breaks ------------------------------------------------------------------
def breaks_of(rows: DataFrame) -> DataFrame:
    """Rows whose opening sum differs from the previous row's closing sum (both non-null)."""
    fixed = rows.withColumn("expected_in_sum", corrected_opening(rows))
    return fixed.where(F.col("expected_in_sum") != F.col("account_in_sum")).select(
        "account_rk", "effective_date", "account_in_sum", "expected_in_sum", "bucket")


def stream_balance_breaks_into(wh: Warehouse, source: str, files_per_batch: int | None = None) -> DataFrame:
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.select(*S.ACCOUNT_BALANCE.columns).withColumn("batch", F.lit(batch_id).cast("int"))
                .withColumn("bucket", _bucket()))
        buckets = [r[0] for r in rows.select("bucket").distinct().collect()]
        if not buckets:
            return
        wh.replace_slices(BALANCE_ROWS, rows, [(batch_id,)])  # a batch that comes again replaces its own rows
        series = wh.table(BALANCE_ROWS).where(F.col("bucket").isin(*buckets))
        wh.replace_slices(BALANCE_BREAKS, breaks_of(series), [(b,) for b in buckets])

    run_until_caught_up(file_stream(wh.spark, source, S.ACCOUNT_BALANCE.schema, files_per_batch), handle,
                        _stream_dir(wh, "breaks"))
    return wh.table(BALANCE_BREAKS).drop("bucket")


def stream_balance_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream balance rows and maintain the list of opening-sum breaks per account."""
    wh = Warehouse.scratch(spark, "stream")
    return stream_balance_breaks_into(wh, stream_path(source_dir, "account_balance"))
