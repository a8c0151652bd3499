"""How much of a drawdown was luck.

A replay draws as many days as the history has, at random and with repeats, and adds up
their balance changes.  Only a few numbers of a day matter for the deepest fall of a
replay: its total change, its highest and lowest point from its start, and its own
deepest fall.  So the bars are read once, and all replays of a symbol run side by side
over its table of days.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = (0.05, 0.5, 0.95)


def day_shapes(change: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Total, highest, lowest and deepest fall of each day, all from its start."""
    shapes = []
    for day in np.split(change, starts[1:]):
        path = np.append(0.0, np.cumsum(day))
        shapes.append((path[-1], path.max(), path.min(), (np.maximum.accumulate(path) - path).max()))
    return np.array(shapes)


def deepest_falls(shapes: np.ndarray, replays: int, rng: np.random.Generator) -> np.ndarray:
    """The deepest fall of each of many random replays of the days."""
    now, peak, fall = np.zeros((3, replays))
    for _ in shapes:
        total, high, low, own = shapes[rng.integers(len(shapes), size=replays)].T
        fall = np.maximum(np.maximum(fall, own), peak - now - low)
        peak = np.maximum(peak, now + high)
        now = now + total
    return fall


def drawdown_range(balances: DataFrame, replays: int = 20_000, seed: int = 1) -> DataFrame:
    """Per symbol: its ``days``, the ``observed`` deepest fall, and the falls that 5,
    50 and 95 % of all replays don't exceed.

    ``balances`` has ``change`` per bar.  Draws depend on ``seed`` and the symbol alone,
    so equal seeds give equal rows.  With 20,000 replays, the share of replays
    below a returned value is off by less than 0.015 in all but one of 10,000 cases.
    """

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bar_start")
        starts = np.flatnonzero(np.diff(pdf["day"], prepend=-1 << 40))
        change, symbol = pdf["change"].to_numpy(), pdf["symbol"].iat[0]
        falls = deepest_falls(day_shapes(change, starts), replays, np.random.default_rng([seed, zlib.crc32(symbol.encode())]))
        observed = day_shapes(change, np.zeros(1, int))[0, 3]
        return pd.DataFrame([(symbol, len(starts), observed, *np.quantile(falls, SHARES, method="inverted_cdf"))],
                            columns=["symbol", "days", "observed", "p05", "p50", "p95"])

    return balances.select("symbol", "bar_start", F.unix_date(F.to_date("bar_start")).alias("day"), "change").groupBy("symbol").applyInPandas(
        replay, "symbol string, days long, observed double, p05 double, p50 double, p95 double")
