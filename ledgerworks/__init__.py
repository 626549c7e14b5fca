"""Ledgerworks: a bank ledger warehouse built on Spark DataFrames.

The package loads ledger and deal extracts into typed tables, computes the
daily turnover and balance marts, the monthly trial balance (Form 101), the
loan-holiday and account-balance marts, and the data-quality and analytical
reports around them. Every job is a DataFrame plan; table writes replace
whole slices so reruns are idempotent.
"""

__version__ = "0.1.0"
