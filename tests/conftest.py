"""Shared fixtures: one local Spark session and DuckDB views over a store."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tickframe.session import build_session

STORE_TABLES = ["instruments", "strategies", "trade_prints", "bars_1m", "tick_lines"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tickframe-tests-", dir="/tmp")
    session = build_session("local[8]", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": f"{work}/checkpoints",
        "spark.sql.warehouse.dir": f"{work}/warehouse",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STORE_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
