"""Shared fixtures: one local session and the test data folders."""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest

from ledgerworks.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="ledgerworks-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerworks-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sf_dir("sf0.01")


def duckdb_rows(source_dir: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB with every table of ``source_dir`` as a view of its name."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def canonical(rows) -> list[tuple]:
    """Rows as sortable text tuples: decimals at 8 places, NULL first."""
    import decimal

    def cell(v):
        if v is None:
            return "\x00"
        if isinstance(v, decimal.Decimal):
            return f"{v:.8f}"
        if isinstance(v, float):
            return f"{v:.6f}"
        return str(v)

    return sorted(tuple(cell(v) for v in r) for r in rows)
