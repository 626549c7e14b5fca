"""Double-entry postings seen as account legs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.schemas import MONEY


def posting_legs(postings: DataFrame, with_side: bool = False, amounts: bool = True) -> DataFrame:
    """Unpivot each posting into its credit leg and its debit leg.

    Output: ``oper_date, account_rk, credit_amount, debet_amount`` (the other
    side's amount is NULL) and optionally ``side``. One scan, no self-join:
    a posting from an account to itself gives two legs of that account.
    With ``amounts=False`` only ``oper_date, account_rk`` are produced, so
    the scan reads no amount columns (pruning does not reach inside the
    unpivoted structs).
    """
    if not amounts:
        return postings.select("oper_date", F.explode(F.array("credit_account_rk", "debet_account_rk"))
                               .alias("account_rk"))
    none = F.lit(None).cast(MONEY)
    credit = [F.col("credit_account_rk").alias("account_rk"), F.col("credit_amount").alias("credit_amount"),
              none.alias("debet_amount")]
    debit = [F.col("debet_account_rk").alias("account_rk"), none.alias("credit_amount"),
             F.col("debet_amount").alias("debet_amount")]
    if with_side:
        credit.append(F.lit("credit").alias("side"))
        debit.append(F.lit("debit").alias("side"))
    return postings.select("oper_date", F.inline(F.array(F.struct(*credit), F.struct(*debit))))
