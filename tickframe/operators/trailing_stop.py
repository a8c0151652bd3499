"""Trades that only a trailing stop ends.

The stop follows the highest price since entry, and a new trade can only start once
the last one has ended.  So whether a bar enters depends on all bars before it, and one
pass over each symbol's bars carries the open trade.  A symbol has at most one bar for
each minute of its history; the pass reads them in batches and keeps four numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions import series

HELD = ("symbol string, bar_start timestamp, close double, trade_id long, entry_price double, peak double, stop_price double, "
        "exit_price double, flow double, position double")


def follow(bars: DataFrame, stop_pct: float, size: float) -> DataFrame:
    """Every bar with the trade that it holds, if any, and what the bar's orders do.

    ``bars`` has ``entry`` and prices.  ``peak`` is the greatest of the entry price and
    the highs of the trade's earlier bars; a bar whose low reaches
    ``peak * (1 - stop_pct)`` ends the trade there, or at its open when that is lower.
    Entries on bars that hold a trade are skipped.
    """

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbol, number, bought, peak = None, 0, None, 0.0
        for batch in batches:
            rows = []
            for own, entry, open_, high, low in zip(*(batch[c] for c in ("symbol", "entry", "open", "high", "low")), strict=True):
                if own != symbol:
                    symbol, number, bought = own, 0, None
                flow = 0.0
                if bought is None and entry:
                    number, bought, peak, flow = number + 1, open_, open_, -size * open_
                if bought is None:
                    rows.append((None, None, None, None, None, 0.0, 0.0))
                    continue
                stop = peak * (1 - stop_pct)
                sold = min(open_, stop) if low <= stop else None
                rows.append((number, bought, peak, stop, sold, flow + (size * sold if sold is not None else 0.0), size * (sold is None)))
                bought, peak = None if sold is not None else bought, max(peak, high)
            held = pd.DataFrame(rows, columns=["trade_id", "entry_price", "peak", "stop_price", "exit_price", "flow", "position"])
            yield pd.concat([batch[["symbol", "bar_start", "close"]], held.astype({"trade_id": "Int64"})], axis=1)

    return (bars.select("symbol", "bar_start", "entry", "open", "high", "low", "close").repartition("symbol")
            .sortWithinPartitions("symbol", "bar_start").mapInPandas(walk, HELD))


def trades(held: DataFrame, size: float) -> DataFrame:
    """One row per trade; exit columns are NULL while it is open."""
    last = F.max(F.struct("bar_start", "peak", "stop_price", "exit_price")).alias("_last")
    ended = F.col("_last.exit_price")
    return held.where("trade_id is not null").groupBy("symbol", "trade_id", "entry_price").agg(F.min("bar_start").alias("entry_time"), last).select(
        "symbol", "entry_time", "entry_price", "_last.peak", "_last.stop_price", F.when(ended.isNotNull(), F.col("_last.bar_start")).alias("exit_time"),
        ended.alias("exit_price"), ((ended - F.col("entry_price")) * size).alias("pnl"))


def balances(held: DataFrame, initial: float, chunk_seconds: int = series.DAY) -> DataFrame:
    """Cash and balance, marked to the close, at every bar."""
    run = series.running(held, ["symbol"], ["bar_start"], {"_cum": ("sum", F.col("flow"))}, chunk_seconds)
    cash = F.lit(initial) + F.col("_cum")
    return run.select("symbol", "bar_start", "position", cash.alias("cash"), (cash + F.col("position") * F.col("close")).alias("balance"),
                      F.lit(initial).alias("initial"))
