"""Strategy reports against values derived from a sequential simulation."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_strategy_loop import simulate
from tickframe.operators import prints as PO
from tickframe.plans import prints as PP
from tickframe.plans import strategy as P
from tickframe.sources.tables import read_table

INITIAL = 10_000_000.0


@pytest.fixture(scope="module")
def store(spark):
    root = os.path.join(data_dir(), "sf0.01")
    bars = PP.ohlc_bars_hourly(spark, root).toPandas()
    sims = {}
    for symbol, grp in bars.groupby("symbol"):
        grp = grp.sort_values("bar_start")
        bal, orders = simulate(grp.to_dict("records"))
        sims[symbol] = (grp, pd.DataFrame(bal, columns=["bar_start", "position", "cash",
                                                        "balance", "change"]), orders)
    return root, sims


def _by_symbol(df, key="symbol"):
    return {k: g for k, g in df.groupby(key)}


def test_result_drawdown_and_equity(spark, store):
    root, sims = store
    result = P.strategy_result(spark, root).toPandas().set_index("symbol")
    dd = P.max_drawdown(spark, root).toPandas().set_index("symbol")
    eq = _by_symbol(P.equity_daily(spark, root).toPandas())
    sharpe = P.sharpe_ratio(spark, root).toPandas().set_index("symbol")
    for symbol, (_, bal, _) in sims.items():
        assert result.loc[symbol, "ending_balance"] == pytest.approx(bal.balance.iloc[-1])
        peak = np.maximum(INITIAL, bal.balance.cummax())
        assert dd.loc[symbol, "max_drawdown"] == pytest.approx((peak - bal.balance).max())
        assert dd.loc[symbol, "max_drawdown_ratio"] == pytest.approx(
            ((peak - bal.balance) / peak).max())
        daily = bal.assign(day=bal.bar_start.dt.date).groupby("day").agg(
            balance=("balance", "last"), position=("position", "last"), bars=("balance", "size"))
        mine = eq[symbol].sort_values("day")
        np.testing.assert_allclose(mine.balance, daily.balance)
        np.testing.assert_array_equal(mine.bars, daily.bars)
        rets = daily.balance / daily.balance.shift(1).fillna(INITIAL) - 1
        assert sharpe.loc[symbol, "days"] == len(rets)
        assert sharpe.loc[symbol, "mean_return"] == pytest.approx(rets.mean(), abs=1e-15)
        if len(rets) >= 2 and rets.std(ddof=1) > 0:
            assert sharpe.loc[symbol, "sharpe"] == pytest.approx(
                rets.mean() / rets.std(ddof=1) * math.sqrt(365), rel=1e-6)


def test_ledger_and_stats(spark, store):
    root, sims = store
    ledger = _by_symbol(P.trade_ledger(spark, root).toPandas())
    stats = P.trade_stats(spark, root).toPandas().set_index("symbol")
    for symbol, (grp, _, orders) in sims.items():
        trades, open_trade = [], None
        for action, when, price in orders:
            if action == "BUY":
                open_trade = [when, price]
            else:
                trades.append((open_trade[0], open_trade[1], when, price, action))
                open_trade = None
        if open_trade:
            trades.append((open_trade[0], open_trade[1], None, None, None))
        if not trades:
            assert symbol not in ledger
            continue
        mine = ledger[symbol].sort_values("trade_id")
        assert list(mine.exit_action.fillna("-")) == [t[4] or "-" for t in trades]
        starts = list(grp.bar_start)
        held = [starts.index(t[2]) - starts.index(t[0]) + 1 if t[2] is not None
                else len(starts) - starts.index(t[0]) for t in trades]
        assert list(mine.bars_held) == held
        pnl = [(t[3] - t[1]) * 10 for t in trades if t[3] is not None]
        row = stats.loc[symbol]
        assert row["trades"] == len(trades) and row["closed"] == len(pnl)
        assert row["wins"] == sum(p > 0 for p in pnl)
        assert row["total_pnl"] == pytest.approx(sum(pnl))
        losses = -sum(p for p in pnl if p < 0)
        if losses > 0:
            assert row["profit_factor"] == pytest.approx(sum(p for p in pnl if p > 0) / losses)


def test_drawdown_periods(spark, store):
    root, sims = store
    got = _by_symbol(P.drawdown_periods(spark, root).toPandas())
    for symbol, (_, bal, _) in sims.items():
        peak = np.maximum(INITIAL, bal.balance.cummax()).to_numpy()
        b, t = bal.balance.to_numpy(), list(bal.bar_start)
        episodes, i = [], 0
        while i < len(b):
            if b[i] < peak[i]:
                j = i
                while j < len(b) and b[j] < peak[j]:
                    j += 1
                k = i + int(np.argmin(b[i:j]))
                episodes.append((t[i], t[k], b[k], peak[k] - b[k], t[j] if j < len(b) else None))
                i = j
            else:
                i += 1
        mine = got.get(symbol, pd.DataFrame(columns=["start_time", "trough_time", "depth"]))
        mine = mine.sort_values("start_time")
        assert len(mine) == len(episodes), symbol
        assert list(mine.start_time) == [e[0] for e in episodes]
        assert list(mine.trough_time) == [e[1] for e in episodes]
        np.testing.assert_allclose(np.asarray(mine.depth, dtype=float),
                                   np.asarray([e[3] for e in episodes], dtype=float))


def test_portfolio_and_buy_and_hold(spark, store):
    root, sims = store
    port = P.portfolio_balance(spark, root).toPandas().sort_values("bar_start")
    times = sorted({t for _, bal, _ in sims.values() for t in bal.bar_start})
    assert list(port.bar_start) == times
    want = []
    for t in times:
        total, started = 0.0, 0
        for _, bal, _ in sims.values():
            upto = bal[bal.bar_start <= t]
            total += upto.balance.iloc[-1] if len(upto) else INITIAL
            started += len(upto) > 0
        want.append((total, started))
    np.testing.assert_allclose(port.total_balance, [w[0] for w in want], rtol=1e-12)
    assert list(port.accounts_started) == [w[1] for w in want]
    bh = P.buy_and_hold(spark, root).toPandas().set_index("symbol")
    for symbol, (grp, _, _) in sims.items():
        assert bh.loc[symbol, "result"] == pytest.approx(
            10 * (grp.close.iloc[-1] - grp.open.iloc[0]))


def test_grid_matches_simulation_per_setting(spark, store):
    root, _ = store
    grid = P.strategy_grid(spark, root).toPandas().set_index(["strategy_id", "symbol"])
    trades = P.strategy_grid_trades(spark, root).toPandas()
    settings = read_table(spark, root, "strategies").where(F.col("active")).toPandas()
    clean = PP.print_clean(spark, root)
    bars_by_len = {}
    for _, s in settings.iterrows():
        bs = int(s.bar_seconds)
        if bs not in bars_by_len:
            bars_by_len[bs] = PO.to_bars(clean, PO.epoch_bucket(F.col("ts"), bs)).toPandas()
        bars = bars_by_len[bs]
        symbols = [s.symbol] if isinstance(s.symbol, str) else sorted(bars.symbol.unique())
        for symbol in symbols:
            grp = bars[bars.symbol == symbol].sort_values("bar_start")
            if grp.empty:
                assert (s.strategy_id, symbol) not in grid.index
                continue
            stop = None if pd.isna(s.stop_pct) else float(s.stop_pct)
            bal, orders = simulate(grp.to_dict("records"), int(s.sma_rows), float(s["size"]),
                                   stop if stop is not None else 1e300,
                                   float(s.initial_balance))
            mine = trades[(trades.strategy_id == s.strategy_id) & (trades.symbol == symbol)]
            exits = [o for o in orders if o[0] != "BUY"]
            assert len(mine) == sum(o[0] == "BUY" for o in orders)
            assert sorted(mine.exit_action.dropna()) == sorted(o[0] for o in exits)
            row = grid.loc[(s.strategy_id, symbol)]
            assert row["orders"] == len(orders), (s.to_dict(), symbol)
            assert row["ending_balance"] == pytest.approx(bal[-1][3], rel=1e-12)
            assert row["orders"] == len(orders)
            assert row["stops"] == sum(o[0] == "STOP" for o in orders)
            peak = np.maximum(float(s.initial_balance), np.maximum.accumulate([b[3] for b in bal]))
            assert row["max_drawdown"] == pytest.approx(
                float((peak - np.array([b[3] for b in bal])).max()), abs=1e-6)


def test_backtest_job_agrees_with_the_single_reports(spark, tmp_path):
    root = os.path.join(data_dir(), "sf0.001")
    summary = {r["symbol"]: r for r in P.backtest_job(spark, root, str(tmp_path / "out")).collect()}
    results = {r["symbol"]: r for r in P.strategy_result(spark, root).collect()}
    orders = Counter(r["symbol"] for r in P.strategy_orders(spark, root).collect())
    assert summary.keys() == results.keys()
    for symbol, row in summary.items():
        assert row["ending_balance"] == pytest.approx(results[symbol]["ending_balance"])
        assert row["orders"] == orders[symbol]
    assert {p.name for p in (tmp_path / "out").iterdir()} == {"trades", "orders", "stop_losses", "balances", "summary"}
