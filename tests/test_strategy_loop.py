"""The window-function strategy against a plain sequential simulation."""

from __future__ import annotations

import os

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from tests.conftest import data_dir
from tickframe.plans import strategy as P


def _exact(x: float) -> Decimal:
    """A price at 12 decimal places, rounded half up."""
    return Decimal(x).quantize(Decimal("1e-12"), rounding=ROUND_HALF_UP)


def simulate(bars, sma_rows=6, size=10.0, stop_pct=0.125, initial=10_000_000.0):
    """Bar-by-bar account: orders fill at the open, on the previous bar's signal."""
    closes, out, orders = [], [], []
    cash, position, stop, entry_ok = initial, 0.0, None, True
    prev_signal = prev_hold = False
    prev_balance = initial
    for b in bars:
        closes.append(b["close"])
        hold = prev_signal
        if hold and not prev_hold:
            cash -= b["open"] * size
            position, stop = size, b["open"] * (1 - stop_pct)
            orders.append(("BUY", b["bar_start"], b["open"]))
        if position and hold and b["low"] <= stop:
            price = min(b["open"], stop)
            cash += price * size
            position = 0.0
            orders.append(("STOP", b["bar_start"], price))
        elif position and not hold:
            cash += b["open"] * size
            position = 0.0
            orders.append(("SELL", b["bar_start"], b["open"]))
        signal = len(closes) >= sma_rows and _exact(b["close"]) * sma_rows > sum(
            _exact(c) for c in closes[-sma_rows:])
        balance = cash + position * b["close"]
        out.append((b["bar_start"], position, cash, balance, balance - prev_balance))
        prev_signal, prev_hold, prev_balance = signal, hold, balance
    return out, orders


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_balances_and_orders_match_a_sequential_loop(spark, store):
    root = os.path.join(data_dir(), store)
    bars = P.print_plans.ohlc_bars_hourly(spark, root).toPandas()
    got_bal = P.balance_series(spark, root).toPandas()
    got_orders = P.strategy_orders(spark, root).toPandas()
    for symbol, grp in bars.groupby("symbol"):
        grp = grp.sort_values("bar_start")
        want, want_orders = simulate(grp.to_dict("records"))
        mine = got_bal[got_bal.symbol == symbol].sort_values("bar_start")
        assert len(mine) == len(want)
        np.testing.assert_allclose(mine["balance"], [w[3] for w in want], rtol=1e-12)
        np.testing.assert_allclose(mine["position"], [w[1] for w in want])
        np.testing.assert_allclose(mine["change"], [w[4] for w in want], atol=1e-6)
        o = got_orders[got_orders.symbol == symbol].sort_values(["bar_start", "action"])
        w = sorted(want_orders, key=lambda r: (r[1], r[0]))
        assert list(o["action"]) == [r[0] for r in w], symbol
        np.testing.assert_allclose(o["price"], [r[2] for r in w])
