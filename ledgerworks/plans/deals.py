"""Deals, payment holidays, products and clients (the raw-deal warehouse).

The loan-holiday mart joins each stored deal version to the holiday rows
and the product rows that start on the same day as the version. Products
arrive as text dates in two formats and are reloaded whole; deals are
appended or topped up; client versions are deduplicated keeping the first
stored row of each key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks import schemas as S
from ledgerworks.functions.dates import lit_date, parse_text_date
from ledgerworks.operators.dedup import distinct_rows, first_per_key, rows_removed_by_first_per_key
from ledgerworks.operators.merge import new_rows
from ledgerworks.operators.versions import asof_fill, latest_version_on
from ledgerworks.plans.inputs import read
from ledgerworks.sources.warehouse import Warehouse

PORTFOLIO_DAY = dt.date(2021, 12, 31)
HOLIDAY_DAY = dt.date(2021, 6, 30)
CLIENT_DAY = dt.date(2019, 6, 30)

MART_COLUMNS = [f.name for f in S.LOAN_HOLIDAY_INFO.schema.fields]


# -- products -----------------------------------------------------------------
def parse_product_dates(extract: DataFrame) -> DataFrame:
    """Product rows with their text dates parsed; text in neither format fails the job (NULL stays NULL)."""
    cols = []
    for c in ("effective_from_date", "effective_to_date"):
        parsed = parse_text_date(F.col(c))
        bad = F.col(c).isNotNull() & parsed.isNull()
        cols.append(F.when(bad, F.raise_error(F.concat(F.lit(f"unparseable {c}: "), F.col(c))))
                    .otherwise(parsed).cast("date").alias(c))
    return extract.select("product_rk", "product_name", *cols)


def parse_products(extract: DataFrame) -> DataFrame:
    """Product versions with their text dates parsed; repeated rows (after parsing) dropped."""
    return parse_product_dates(extract).dropDuplicates()


def reload_products(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Replace the product table from the product extract in one write."""
    wh = wh or Warehouse.scratch(spark, "deals")
    extract = read(spark, source_dir, "product")
    wh.full_refresh(S.PRODUCT, parse_products(extract))
    return wh.table(S.PRODUCT)


# -- loan-holiday mart ------------------------------------------------------------
def loan_holiday_mart(deals: DataFrame, holidays: DataFrame, products: DataFrame) -> DataFrame:
    """Each deal row with every holiday and product row starting on its version date.

    Repeated rows on any side multiply, as in the mart's definition; the
    mart's effective dates are the holiday's (NULL without one).
    """
    d = deals.alias("d")
    h = holidays.alias("h")
    p = products.alias("p")
    j = (d.join(h, (F.col("d.deal_rk") == F.col("h.deal_rk"))
                & (F.col("d.effective_from_date") == F.col("h.effective_from_date")), "left")
         .join(p, (F.col("p.product_rk") == F.col("d.product_rk"))
               & (F.col("p.effective_from_date") == F.col("d.effective_from_date")), "left"))
    return j.select(
        F.col("d.deal_rk").alias("deal_rk"), F.col("h.effective_from_date").alias("effective_from_date"),
        F.col("h.effective_to_date").alias("effective_to_date"), F.col("d.agreement_rk").alias("agreement_rk"),
        F.col("d.client_rk").alias("client_rk"), F.col("d.department_rk").alias("department_rk"),
        F.col("d.product_rk").alias("product_rk"), F.col("p.product_name").alias("product_name"),
        F.col("d.deal_type_cd").alias("deal_type_cd"), F.col("d.deal_start_date").alias("deal_start_date"),
        F.col("d.deal_name").alias("deal_name"), F.col("d.deal_num").alias("deal_number"),
        F.col("d.deal_sum").alias("deal_sum"),
        *[F.col(f"h.{c}").alias(c) for c in ("loan_holiday_type_cd", "loan_holiday_start_date",
                                              "loan_holiday_finish_date", "loan_holiday_fact_finish_date",
                                              "loan_holiday_finish_flg", "loan_holiday_last_possible_date")])


def loan_holiday_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the loan-holiday mart from stored deals, holidays and reloaded products."""
    wh = Warehouse.scratch(spark, "deals")
    products = reload_products(spark, source_dir, wh)
    mart = loan_holiday_mart(read(spark, source_dir, "deal_info"), read(spark, source_dir, "loan_holiday"),
                             products)
    wh.full_refresh(S.LOAN_HOLIDAY_INFO, mart)
    return wh.table(S.LOAN_HOLIDAY_INFO)


def top_up(wh: Warehouse, spec: S.TableSpec, batch: DataFrame) -> DataFrame:
    """Append the distinct batch rows the table does not hold yet (NULLs equal).

    Rerunning with the same batch adds nothing. Of a table stored in buckets,
    only those that the batch falls into are read. Returns the appended rows.
    """
    batch = batch.select(*spec.columns)
    stored = wh.in_buckets(spec, wh.buckets_of(spec, batch)) if spec.bucket else wh.table(spec)
    fresh = wh.staged(new_rows(stored, batch))
    wh.append(spec, fresh)
    return fresh


def refresh_loan_holidays(wh: Warehouse, deal_batch: DataFrame, holidays: DataFrame,
                          product_extract: DataFrame) -> DataFrame:
    """Top up deals, reload products, rebuild the mart; returns the mart."""
    with wh.logged_run("insert", S.LOAN_HOLIDAY_INFO.name, "loan holiday refresh"):
        top_up(wh, S.DEAL_INFO, deal_batch)
        wh.full_refresh(S.PRODUCT, parse_products(product_extract))
        mart = loan_holiday_mart(wh.table(S.DEAL_INFO), holidays, wh.table(S.PRODUCT))
        wh.full_refresh(S.LOAN_HOLIDAY_INFO, mart)
    return wh.table(S.LOAN_HOLIDAY_INFO)


def loan_holiday_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole loan-holiday job into an empty warehouse: each distinct deal stored once."""
    wh = Warehouse.scratch(spark, "deals")
    return refresh_loan_holidays(wh, read(spark, source_dir, "deal_info"), read(spark, source_dir, "loan_holiday"),
                                 read(spark, source_dir, "product"))


def loan_holiday_summary_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deals and holidays per product and holiday type in the loan-holiday mart."""
    mart = loan_holiday_mart(distinct_rows(read(spark, source_dir, "deal_info")),
                             read(spark, source_dir, "loan_holiday"),
                             parse_products(read(spark, source_dir, "product")))
    rows = mart.where(F.col("loan_holiday_start_date").isNotNull())
    return rows.groupBy("product_rk", "loan_holiday_type_cd").agg(
        F.min("product_name").alias("product_name"),
        F.countDistinct("deal_rk").alias("deals"),
        F.countDistinct("deal_rk", "loan_holiday_start_date").alias("holidays"))


def loan_holidays_active_on_day(spark: SparkSession, source_dir: str, day=HOLIDAY_DAY) -> DataFrame:
    """Payment holidays in force on a day; a holiday stored on two deal versions appears once."""
    h = distinct_rows(read(spark, source_dir, "loan_holiday"))
    end = F.coalesce("loan_holiday_fact_finish_date", "loan_holiday_finish_date")
    d = lit_date(day)
    return (h.where((F.col("loan_holiday_start_date") <= d) & (d <= end))
            .select("deal_rk", "loan_holiday_type_cd", "loan_holiday_start_date", end.alias("holiday_end"))
            .distinct())


def deals_without_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal versions that find no product version starting on their version date."""
    deals = distinct_rows(read(spark, source_dir, "deal_info")).select(
        "deal_rk", "effective_from_date", "product_rk").distinct()
    products = parse_products(read(spark, source_dir, "product"))
    versions = products.select("product_rk", "effective_from_date").distinct()
    known = products.select("product_rk").distinct().withColumn("known", F.lit(True))
    unmatched = deals.join(versions, ["product_rk", "effective_from_date"], "left_anti")
    return (unmatched.join(known, "product_rk", "left")
            .select("deal_rk", "effective_from_date", "product_rk",
                    F.when(F.col("known"), F.lit("no_version_start")).otherwise(F.lit("unknown_product"))
                    .alias("reason")))


def unmatched_loan_holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holiday rows whose deal has no version starting on their effective date."""
    h = distinct_rows(read(spark, source_dir, "loan_holiday"))
    deals = distinct_rows(read(spark, source_dir, "deal_info")).select("deal_rk", "effective_from_date").distinct()
    unmatched = h.join(deals, ["deal_rk", "effective_from_date"], "left_anti")
    facts = deals.select("deal_rk", F.col("effective_from_date").alias("fact_day"),
                         F.col("effective_from_date").alias("nearest_deal_from"))
    filled = asof_fill(unmatched, facts, "deal_rk", "effective_from_date", "fact_day", ["nearest_deal_from"])
    return filled.select("deal_rk", "effective_from_date", "loan_holiday_type_cd", "loan_holiday_start_date",
                         "nearest_deal_from")


def deal_portfolio_by_department(spark: SparkSession, source_dir: str, day=PORTFOLIO_DAY) -> DataFrame:
    """Deals in force on a day per department and normalised deal type: count and sum."""
    deals = distinct_rows(read(spark, source_dir, "deal_info"))
    d = lit_date(day)
    in_force = deals.where((F.col("effective_from_date") <= d) & (d <= F.col("effective_to_date")))
    deal_type = F.upper(F.regexp_replace("deal_type_cd", r"^\s+|\s+$", ""))
    return in_force.groupBy("department_rk", deal_type.alias("deal_type")).agg(
        F.countDistinct("deal_rk").alias("deals"),
        F.coalesce(F.sum("deal_sum"), F.lit(0)).cast(S.SUM_MONEY).alias("total_sum"))


def load_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the deal extract, repeated rows dropped within the extract, to an empty deal table."""
    wh = Warehouse.scratch(spark, "deals")
    append_deals(wh, read(spark, source_dir, "deal_info"))
    return wh.table(S.DEAL_INFO)


def append_deals(wh: Warehouse, extract: DataFrame) -> None:
    """Dedup sees only the extract: appending the same extract twice doubles every row."""
    with wh.logged_run("insert", S.DEAL_INFO.name, "load deals"):
        wh.append(S.DEAL_INFO, extract.dropDuplicates())


def compare_row_counts(table: DataFrame, extract: DataFrame) -> DataFrame:
    """Row and distinct-row counts of a stored table and an incoming extract, and their overlap.

    Helps choose between a top-up (mostly overlapping) and a reload.
    """
    cols = table.columns
    sides = (table.select(*cols).withColumn("side", F.lit("table"))
             .unionByName(extract.select(*cols).withColumn("side", F.lit("file"))))
    per_row = sides.groupBy(*cols).agg(
        F.count(F.when(F.col("side") == "table", 1)).alias("n_table"),
        F.count(F.when(F.col("side") == "file", 1)).alias("n_file"))
    totals = per_row.agg(
        F.sum("n_table").alias("table_rows"), F.sum("n_file").alias("file_rows"),
        F.count(F.when(F.col("n_table") > 0, 1)).alias("table_distinct"),
        F.count(F.when(F.col("n_file") > 0, 1)).alias("file_distinct"),
        F.count(F.when((F.col("n_table") > 0) & (F.col("n_file") > 0), 1)).alias("overlap"))
    return totals.selectExpr(
        "stack(2, 'table', table_rows, table_distinct, overlap, 'file', file_rows, file_distinct, overlap) "
        "AS (side, row_count, distinct_rows, overlap_rows)").select(
        "side", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.col("overlap_rows").cast("bigint").alias("overlap_rows"))


# -- clients --------------------------------------------------------------------
CLIENT_KEY = ["client_rk", "effective_from_date"]


def dedup_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the first stored row of each client version and replace the client table with them."""
    wh = Warehouse.scratch(spark, "clients")
    clients = read(spark, source_dir, "client", with_order=True)
    with wh.logged_run("delete", S.CLIENT.name, "dedup clients"):
        wh.full_refresh(S.CLIENT, first_per_key(clients, CLIENT_KEY))
    return wh.table(S.CLIENT)


def removed_client_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The client rows the dedup drops: all but the first stored row of each version."""
    return rows_removed_by_first_per_key(read(spark, source_dir, "client", with_order=True), CLIENT_KEY)


def client_version_on_day(spark: SparkSession, source_dir: str, day=CLIENT_DAY) -> DataFrame:
    """The deduplicated client version in force on a day (latest start), per client."""
    clients = first_per_key(read(spark, source_dir, "client", with_order=True), CLIENT_KEY)
    v = latest_version_on(clients, ["client_rk"], "effective_from_date", "effective_to_date", day,
                          open_end_null=False)
    return v.select("client_rk", "effective_from_date", "client_name", "client_type_cd", "department_rk")
