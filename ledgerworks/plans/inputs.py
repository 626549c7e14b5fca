"""Typed access to the extract tables a job reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerworks import schemas as S
from ledgerworks.operators.dedup import distinct_rows, first_per_key
from ledgerworks.sources.extracts import read_table


@dataclass
class LedgerTables:
    """The ledger inputs, deduplicated the way every ledger job reads them.

    ``postings``, ``accounts``, ``balances`` and ``ledger`` are whole-row
    distinct; ``rates`` keeps the first stored row of each
    (data_actual_date, currency_rk).
    """

    postings: DataFrame
    accounts: DataFrame
    balances: DataFrame
    rates: DataFrame
    ledger: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "LedgerTables":
        raw_rates = read_table(spark, source_dir, "md_exchange_rate_d", S.MD_EXCHANGE_RATE_D, with_order=True)
        return cls(
            postings=distinct_rows(read_table(spark, source_dir, "ft_posting_f", S.FT_POSTING_F)),
            accounts=distinct_rows(read_table(spark, source_dir, "md_account_d", S.MD_ACCOUNT_D)),
            balances=distinct_rows(read_table(spark, source_dir, "ft_balance_f", S.FT_BALANCE_F)),
            rates=first_per_key(raw_rates, ["data_actual_date", "currency_rk"]),
            ledger=distinct_rows(read_table(spark, source_dir, "md_ledger_account_s", S.MD_LEDGER_ACCOUNT_S)),
        )

    @classmethod
    def from_warehouse(cls, wh) -> "LedgerTables":
        """The detail tables of a loaded warehouse (already deduplicated by the loads)."""
        return cls(postings=distinct_rows(wh.table(S.FT_POSTING_F)), accounts=wh.table(S.MD_ACCOUNT_D),
                   balances=wh.table(S.FT_BALANCE_F), rates=wh.table(S.MD_EXCHANGE_RATE_D),
                   ledger=wh.table(S.MD_LEDGER_ACCOUNT_S))


# Extracts whose layout differs from their table: product dates arrive as text.
EXTRACT_SPECS = {"product": S.TableSpec("rd", "product", S.PRODUCT_EXTRACT)}


def read(spark: SparkSession, source_dir: str, name: str, with_order: bool = False) -> DataFrame:
    """One extract table with its declared extract schema."""
    spec = EXTRACT_SPECS.get(name, S.BY_NAME.get(name))
    return read_table(spark, source_dir, name, spec, with_order=with_order)
