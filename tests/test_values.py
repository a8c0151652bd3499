"""Values of the simple tick steps and of executed stops, worked out in plain Python."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tests.conftest import data_dir
from tickframe.plans import prints, strategy, ticks

ODD = "odd"


def root() -> str:
    return os.path.join(data_dir(), ODD)


@pytest.fixture(scope="module")
def kept(spark):
    return [r.asDict() for r in ticks.tick_parse(spark, root()).collect()]


def test_event_times(spark, kept):
    """Later times than Python's are left out."""
    rows = {(r["path"], r["line_no"]): tuple(r)[2:] for r in ticks.tick_event_time(spark, root()).where("timestamp < 4e9").collect()}
    present = [r for r in kept if r["timestamp"] < 4e9]
    assert len(rows) == len(present) > 100
    for r in present:
        want = r["timestamp"], datetime(1970, 1, 1) + timedelta(seconds=r["timestamp"]), r["close"]
        assert str(rows[r["path"], r["line_no"]]) == str(want)


def test_every_tick_is_in_the_windows_around_it(spark, kept):
    got = defaultdict(set)
    rows = ticks.window_assign(spark, root()).collect()
    for r in rows:
        got[r["path"], r["line_no"]].add((r["timestamp"], r["window_start"], str(r["close"])))
    assert len(rows) == 6 * len(kept)
    for r in kept:
        t = r["timestamp"]
        assert got[r["path"], r["line_no"]] == {(t, start, str(r["close"])) for start in range(t - t % 60 - 300, t + 1, 60)}


def test_indicators_by_name(spark):
    windows = {r["window_start"]: (r["timestamp"], r["period"], str(r["sma"])) for r in ticks.window_sma(spark, root()).collect()}
    flat = ticks.indicator_map(spark, root()).collect()
    found = ticks.indicator_lookup(spark, root()).collect()
    assert len(flat) == len(found) == len(windows)
    for r in flat:
        assert (r["timestamp"], r["period"], str(r["value"])) == windows[r["window_start"]] and r["key"] == r["name"] == "SMA"
    for r in found:
        assert (r["timestamp"], r["period"], str(r["sma"])) == windows[r["window_start"]] and r["ema"] is None


def test_executed_stops(spark):
    bars = {(r["symbol"], r["bar_start"]): r for r in prints.ohlc_bars_hourly(spark, root()).collect()}
    orders = {(r["symbol"], r["trade_id"], r["action"]): r for r in strategy.strategy_orders(spark, root()).collect()}
    stops = strategy.stop_losses(spark, root()).collect()
    assert len(stops) == sum(action == "STOP" for *_, action in orders) > 0
    for r in stops:
        buy = orders[r["symbol"], r["trade_id"], "BUY"]
        opened = bars[r["symbol"], r["bar_start"]]["open"]
        assert (r["entry_time"], r["entry_price"]) == (buy["bar_start"], buy["price"])
        assert r["stop_price"] == pytest.approx(buy["price"] * .875)
        assert r["price"] == pytest.approx(min(opened, r["stop_price"])) and r["gapped"] == (opened < r["stop_price"])
