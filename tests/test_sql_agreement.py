"""Every query that has SQL beside its code returns exactly what DuckDB computes from that SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

from ledgerworks.plans import (analytics, balance_sheet, balances, deals, ingest, ledger_jobs, portfolio,
                               quality)
from ledgerworks.streaming import jobs as streaming
from tests.conftest import canonical, data_root, duckdb_rows

SQL_DIR = Path(ledger_jobs.__file__).parent / "sql"
MODULES = (ledger_jobs, ingest, quality, analytics, deals, balances, streaming, balance_sheet,
           portfolio)


def query_function(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, small_dir, name):
    got = canonical(query_function(name)(spark, small_dir).collect())
    expected = canonical(duckdb_rows(small_dir, (SQL_DIR / f"{name}.sql").read_text()))
    assert got == expected


def test_repair_refuses_repeated_keys_in_odd_tables(spark):
    # The odd copy stores some (account_rk, effective_date) keys twice.
    odd = str(Path(data_root()) / "odd")
    with pytest.raises(Exception, match="NULL or repeated"):
        balances.repair_account_balance(spark, odd).collect()
