"""Backtests with shared accounts, latched rules and order fills against plain loops."""

from __future__ import annotations

import glob
import itertools
import os
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.conftest import data_dir
from tickframe.operators import fills, resampling
from tickframe.operators import indicators as I
from tickframe.operators import strategy as S
from tickframe.plans import backtests, prints, strategy
from tickframe.plans import bars as bar_plans
from tickframe.session import checkpoint_root

STORES = ["sf0.01", "odd"]


@pytest.mark.parametrize("store", STORES)
def test_shared_account_matches_a_loop(spark, store, tmp_path):
    root = os.path.join(data_dir(), store)
    currency = {}
    for r in sorted(backtests.read_table(spark, root, "instruments").collect(), key=lambda r: -r["instrument_id"]):
        currency[r["symbol"]] = r["quote_ccy"]
    bars, orders = defaultdict(list), defaultdict(list)
    for r in prints.ohlc_bars_hourly(spark, root).collect():
        bars[currency.get(r["symbol"]), r["bar_start"]].append(r)
    for r in strategy.strategy_orders(spark, root).collect():
        orders[currency.get(r["symbol"]), r["bar_start"]].append(r)
    want, state = {}, {}
    for account, at in sorted((k for k in bars if k[0]), key=lambda k: k):
        own = state.setdefault(account, {"cash": 100_000.0, "held": {}, "close": {}, "peak": 100_000.0})
        for o in sorted(orders[account, at], key=lambda o: (("SELL", "BUY", "STOP").index(o["action"]), o["symbol"].encode())):
            if o["action"] == "BUY":
                spent = own["cash"] / 10
                own["cash"] -= spent
                own["held"][o["symbol"]] = spent / o["price"]
            else:
                own["cash"] += own["held"].pop(o["symbol"]) * o["price"]
        own["close"].update({b["symbol"]: b["close"] for b in bars[account, at]})
        balance = own["cash"] + sum(units * own["close"][s] for s, units in own["held"].items())
        own["peak"] = max(own["peak"], balance)
        want[account, at] = own["cash"], len(own["held"]), balance, own["peak"]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in backtests.account_backtest(spark, root, str(tmp_path / "out")).collect()}
    assert got.keys() == want.keys()
    np.testing.assert_allclose([got[k] for k in want], list(want.values()), rtol=1e-10)
    summary = {r["quote_ccy"]: r for r in spark.read.parquet(f"{tmp_path}/out/summary").collect()}
    for account, own in state.items():
        last = max(k for k in want if k[0] == account)
        assert summary[account]["ending_balance"] == pytest.approx(want[last][2])
        assert summary[account]["max_drawdown"] == pytest.approx(max(w[3] - w[2] for k, w in want.items() if k[0] == account))


@pytest.mark.parametrize("store", STORES)
def test_latched_rules_match_a_loop(spark, store, tmp_path):
    root = os.path.join(data_dir(), store)
    bars = prints.ohlc_bars_hourly(spark, root).select("symbol", "bar_start", "open", "high", "low", "close")
    table = bars.toPandas()
    for indicator in (I.rsi(bars), I.macd(bars), I.bollinger_bands(bars).drop("close")):
        table = table.merge(indicator.toPandas(), on=["symbol", "bar_start"])
    got = {(r["rule"], r["symbol"]): r for r in backtests.indicator_rules_backtest(spark, root, str(tmp_path / "out")).collect()}
    assert len(got) == 4 * table.symbol.nunique() and sum(r["orders"] for r in got.values()) > 10
    for symbol, own in table.sort_values("bar_start").groupby("symbol"):
        rows = own.to_dict("records")
        for rule in ("rsi", "macd", "bands", "breakout"):
            on = was = False
            cash, stop, held = 10_000_000.0, None, False
            peak, fall, ratio, orders, stops = cash, 0.0, 0.0, 0, 0
            for i, b in enumerate(rows):
                hold = on
                if hold and not was:
                    held, stop, cash, orders = True, b["open"] * .875, cash - 10 * b["open"], orders + 1
                if held and hold and b["low"] <= stop:
                    held, cash, orders, stops = False, cash + 10 * min(stop, b["open"]), orders + 1, stops + 1
                elif held and not hold:
                    held, cash, orders = False, cash + 10 * b["open"], orders + 1
                before, c = rows[i - 20:i] if i >= 20 else [], b["close"]
                enter, leave = {
                    "rsi": (30 - b["rsi_14"] > 1e-9, b["rsi_14"] - 70 > 1e-9),
                    "macd": (b["macd"] - b["signal"] > 1e-12 * c, b["signal"] - b["macd"] > 1e-12 * c),
                    "bands": (b["lower"] - c > 1e-12 * c, c - b["mid"] > 1e-12 * c),
                    "breakout": (bool(before) and c > max(x["high"] for x in before), bool(before) and c < min(x["low"] for x in before)),
                }[rule]
                was, on = hold, True if enter else False if leave else on
                balance = cash + 10 * c * held
                peak = max(peak, balance)
                fall, ratio = max(fall, peak - balance), max(ratio, (peak - balance) / peak)
            mine = got[rule, symbol]
            assert (mine["orders"], mine["stops"]) == (orders, stops), (rule, symbol)
            np.testing.assert_allclose([mine[c] for c in ("ending_balance", "max_drawdown", "max_drawdown_ratio")], [balance, fall, ratio], rtol=1e-9, atol=1e-6)
    assert spark.read.parquet(f"{tmp_path}/out/orders").count() == sum(r["orders"] for r in got.values())


@pytest.mark.parametrize(("store", "size"), [("sf0.01", 10.0), ("odd", 10.0), ("sf0.01", 2500.0), ("odd", 700.0)])
def test_fills_match_a_loop_also_past_the_hour(spark, store, size):
    root = os.path.join(data_dir(), store)
    tape = prints.print_clean(spark, root, ["symbol", "ts", "print_id", "price", "qty"]).cache()
    orders = strategy.strategy_orders(spark, root).cache()
    by_symbol = {s: t.sort_values(["ts", "print_id"]).to_dict("records") for s, t in tape.toPandas().groupby("symbol")}
    rows = {(r["symbol"], r["trade_id"], r["action"]): r for r in fills.fill_orders(orders, tape, size).collect()}
    wanted = orders.toPandas().to_dict("records")
    assert len(rows) == len(wanted) > 0
    past = short = 0
    for o in wanted:
        filled = value = 0.0
        started = False
        for p in by_symbol[o["symbol"]]:
            started = started or p["ts"] >= o["bar_start"] and (o["action"] != "STOP" or p["price"] <= o["stop_price"])
            if started:
                take = min(p["qty"], size - filled)
                filled, value, at = filled + take, value + take * p["price"], p["ts"]
                if size - filled < 1e-9:
                    break
        got = rows[o["symbol"], o["trade_id"], o["action"]]
        np.testing.assert_allclose([got["filled"], got["avg_price"], got["price_ratio"]], [filled, value / filled, value / filled / o["price"]], rtol=1e-8)
        assert got["filled_at"] == at.to_pydatetime()
        past += (at - o["bar_start"]).total_seconds() > 7200
        short += size - filled > 1e-9
    assert size == 10.0 or past and short


def test_order_fills_read_the_prints_once(spark, monkeypatch):
    """Bars, orders and fills share one pass over the store's prints."""
    read, names = prints.read_table, []
    monkeypatch.setattr(prints, "read_table", lambda session, root, name: names.append(name) or read(session, root, name))
    assert backtests.order_fills(spark, os.path.join(data_dir(), "sf0.001")).count()
    assert names == ["trade_prints"]


def test_fills_start_at_the_stop_and_skip_nameless_prints(spark):
    """Prints at the same time count by their id."""
    at = datetime(2024, 3, 4, 10)
    tape = spark.createDataFrame([
        ("A", at + timedelta(minutes=5), 2, 100.0, 4.0), ("A", at + timedelta(minutes=5), 1, 90.0, 3.0),
        ("A", at + timedelta(minutes=20), 3, 80.0, 20.0), (None, at, 4, 1.0, 100.0), ("B", at, None, 50.0, 6.0),
    ], "symbol string, ts timestamp, print_id long, price double, qty double")
    orders = spark.createDataFrame([
        ("A", 1, "BUY", at, 100.0, None), ("A", 1, "STOP", at, 100.0, 85.0), ("A", 2, "STOP", at, 100.0, 95.0), ("B", 1, "BUY", at, 50.0, None),
    ], "symbol string, trade_id long, action string, bar_start timestamp, price double, stop_price double")
    got = {tuple(r)[:3]: (r["filled"], r["avg_price"], r["filled_at"]) for r in fills.fill_orders(orders, tape).collect()}
    last = at + timedelta(minutes=20)
    assert got == {("A", 1, "BUY"): (10.0, 91.0, last), ("A", 1, "STOP"): (10.0, 80.0, last), ("A", 2, "STOP"): (10.0, 91.0, last),
                   ("B", 1, "BUY"): (6.0, 50.0, at)}


@pytest.mark.parametrize("store", STORES)
def test_trailing_stop_matches_a_loop(spark, store, tmp_path):
    root = os.path.join(data_dir(), store)
    bars = S.signals(bar_plans.clean(spark, root).select("symbol", "bar_start", "open", "high", "low", "close")).toPandas()
    got = {(r["symbol"], r["entry_time"]): tuple(r)[2:] for r in backtests.trailing_stop_backtest(spark, root, str(tmp_path / "out")).collect()}
    want, ending, gaps = {}, {}, 0
    for symbol, own in bars.sort_values("bar_start").groupby("symbol"):
        trade, result = None, 0.0
        for b in own.to_dict("records"):
            if trade is None and b["entry"]:
                trade = [b["bar_start"].to_pydatetime(), b["open"], b["open"], []]
            if trade is not None:
                at, price, peak, highs = trade
                peak = max([price, *highs])
                stop = peak * (1 - 0.015625)
                row = (price, peak, stop)
                want[symbol, at] = (*row, None, None, None)
                if b["low"] <= stop:
                    out = min(b["open"], stop)
                    gaps += out < stop
                    want[symbol, at] = (*row, b["bar_start"].to_pydatetime(), out, (out - price) * 10)
                    trade, result = None, result + (out - price) * 10
                else:
                    trade[3] = [max([*highs, b["high"]])]
        ending[symbol] = result + (10 * (own["close"].iat[-1] - trade[1]) if trade else 0)
    assert got.keys() == want.keys() and gaps
    for key, row in want.items():
        assert got[key] == pytest.approx(row) if row[3] is None else (got[key][3] == row[3] and got[key][:3] + got[key][4:] == pytest.approx(row[:3] + row[4:]))
    summary = {r["symbol"]: r["result"] for r in spark.read.parquet(f"{tmp_path}/out/summary").collect()}
    assert summary == pytest.approx(ending, abs=1e-4)


def test_drawdown_range_covers_all_replays(spark):
    """Three made-up days have 27 equally likely replays."""
    days = [[3.0, -5.0, 1.0], [-2.0], [4.0, -1.0]]
    rows = [("A", datetime(2024, 3, 4 + d, h), change) for d, day in enumerate(days) for h, change in enumerate(day)] + [("B", datetime(2024, 3, 4), -2.0)]
    bal = spark.createDataFrame(rows, "symbol string, bar_start timestamp, change double")

    def fall(draw) -> float:
        path = np.append(0, np.cumsum([x for d in draw for x in days[d]]))
        return (np.maximum.accumulate(path) - path).max()

    every = np.array([fall(draw) for draw in itertools.product(range(3), repeat=3)])
    first, again, other = (drawdown(bal, seed) for bal, seed in ((bal, 5), (bal.orderBy("change").repartition(3), 5), (bal, 6)))
    assert first == again and first["B"] == other["B"] == (1, 2.0, 2.0, 2.0, 2.0)
    for row in (first["A"], other["A"]):
        assert row[:2] == (3, fall(range(3)))
        for share, value in zip((.05, .5, .95), row[2:], strict=True):
            assert (every < value - 1e-9).mean() <= share + .02 and (every <= value + 1e-9).mean() >= share - .02


def drawdown(bal, seed: int) -> dict:
    return {r["symbol"]: tuple(r)[1:] for r in resampling.drawdown_range(bal, seed=seed).collect()}


@pytest.mark.parametrize("store", STORES)
def test_rotation_matches_a_loop(spark, store, tmp_path):
    root = os.path.join(data_dir(), store)
    currency = {r["symbol"]: r["quote_ccy"] for r in backtests.quote_currencies(spark, root).collect()}
    prices = defaultdict(lambda: defaultdict(dict))
    for r in prints.daily_bars(spark, root).collect():
        if r["symbol"] in currency:
            prices[currency[r["symbol"]]][r["symbol"]][r["day"]] = r["vwap"]
    got = {(r["quote_ccy"], r["day"]): (r["held"], r["balance"]) for r in backtests.rotation_backtest(spark, root, str(tmp_path / "out")).collect()}
    n = 0
    for account, own in prices.items():
        days = sorted({d for series in own.values() for d in series})

        def price(symbol, day):
            known = [d for d in own[symbol] if d <= day]
            return own[symbol][max(known)] if known else None

        day, balance = days[0], 100_000.0
        while day <= days[-1]:
            rises = [(-price(s, day - timedelta(1)) / price(s, day - timedelta(8)), s) for s in own if price(s, day - timedelta(8))]
            held = [s for _, s in sorted(rises)[:3]]
            assert got[account, day] == (held, pytest.approx(balance))
            if held and day < days[-1]:
                balance *= np.mean([price(s, day + timedelta(1)) / price(s, day) for s in held])
            day, n = day + timedelta(1), n + 1
    assert n == len(got) and any(held for held, _ in got.values())


@pytest.mark.parametrize("store", STORES)
def test_luck_of_the_best_setting_matches_a_loop(spark, store):
    root = os.path.join(data_dir(), store)
    balances, _ = strategy.grid_balances(spark, root)
    size = {r["strategy_id"]: r["size"] for r in backtests.read_table(spark, root, "strategies").collect()}
    days = [r["ts"].date() for r in prints.print_clean(spark, root, ["symbol", "ts"]).select("ts").collect()]
    first, n = min(days), (max(days) - min(days)).days + 1
    profits = defaultdict(lambda: defaultdict(lambda: [0.0] * 8))
    for r in balances.collect():
        if size[r["strategy_id"]] > 0:
            profits[r["symbol"]][r["strategy_id"]][8 * (r["bar_start"].date() - first).days // n] += r["change"] / size[r["strategy_id"]]
    want = {}
    for symbol, own in profits.items():
        if len(own) < 2:
            continue
        fails, chosen, other = 0, [], []
        for half in itertools.combinations(range(8), 4):
            inside = {s: sum(p[b] for b in half) for s, p in own.items()}
            outside = {s: sum(p) - inside[s] for s, p in own.items()}
            pick = min(s for s in own if inside[s] >= max(inside.values()) - 1e-6)
            fails += outside[pick] < np.median(list(outside.values())) - 1e-6
            chosen.append(inside[pick])
            other.append(outside[pick])
        want[symbol] = len(own), fails, np.mean(chosen), np.mean(other)
    got = {r["symbol"]: tuple(r)[1:] for r in backtests.strategy_overfit(spark, root).collect()}
    assert got.keys() == want.keys() and want
    np.testing.assert_allclose([got[s] for s in want], list(want.values()), rtol=1e-9, atol=1e-6)


@pytest.fixture
def small_store(spark, tmp_path):
    """Two settings for one symbol that trades every minute for eleven hours around midnight."""
    at = "timestamp_seconds(1709589600 + 60 * id)"
    spark.range(660).selectExpr(
        "id AS print_id", "'A' AS symbol", "'X' AS venue", f"{at} AS ts", f"{at} AS received_at", "100D + id * 37 % 11 AS price",
        "1D AS qty", "'buy' AS side", "array('late') AS conditions").write.parquet(f"{tmp_path}/trade_prints.parquet")
    spark.range(1, 3).selectExpr(
        "id AS strategy_id", "'s' AS name", "string(null) AS symbol", "int(60 * id) AS bar_seconds", "int(2) AS sma_rows", "1D AS size",
        "0.05D AS stop_pct", "1000D AS initial_balance", "true AS active", f"{at} AS created_at").write.parquet(f"{tmp_path}/strategies.parquet")
    return str(tmp_path)


def test_luck_of_settings_cleans_the_prints_once(spark, small_store, monkeypatch):
    cleaned, clean = [], prints.print_clean
    monkeypatch.setattr(prints, "print_clean", lambda *args: cleaned.append(args) or clean(*args))
    assert [r["settings"] for r in backtests.strategy_overfit(spark, small_store).collect()] == [2]
    assert len(cleaned) == 1


def test_settings_grid_stores_only_what_its_summary_reads(spark, small_store):
    def stored():
        return set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/tickframe/grid/**/balances", recursive=True))

    before = stored()
    rows = {r["strategy_id"]: r["ending_balance"] for r in strategy.strategy_grid(spark, small_store).collect()}
    [path] = stored() - before
    assert spark.read.parquet(path).columns == ["strategy_id", "symbol", "bar_start", "balance", "initial"]
    last = {r["strategy_id"]: r["balance"] for r in strategy.grid_balances(spark, small_store)[0].orderBy("bar_start").collect()}
    assert rows == last and len(rows) == 2
