"""Parquet tables of the market-data store.

Each table lives at ``<root>/<name>.parquet``.  Readers select the named
columns explicitly, so that a projection later in the plan prunes the scan and
filters push down into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Column names of each table, in table order.
TABLE_COLUMNS = {
    "instruments": ["instrument_id", "symbol", "asset_class", "quote_ccy", "venue",
                    "tick_size", "lot_size", "listed_at", "description"],
    "strategies": ["strategy_id", "name", "symbol", "bar_seconds", "sma_rows", "size",
                   "stop_pct", "initial_balance", "active", "created_at"],
    "trade_prints": ["print_id", "symbol", "venue", "ts", "received_at", "price", "qty",
                     "side", "conditions"],
    "bars_1m": ["symbol", "bar_start", "open", "high", "low", "close", "volume", "trades",
                "revision", "received_at"],
    "tick_lines": ["path", "line_no", "value"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the store under ``root``."""
    df = spark.read.parquet(table_path(root, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df
