"""Physical-plan checks: shuffles, Python nodes and column pruning."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickframe.operators import strategy as S
from tickframe.operators import windows as W
from tickframe.plans import bars, prints, ticks


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def root():
    return os.path.join(data_dir(), "sf0.01")


def test_window_job_has_one_exchange_and_no_python(spark):
    p = plan(ticks.window_sma(spark, root()))
    assert p.count("Exchange hashpartitioning") == 1
    assert "Python" not in p and "ArrowEval" not in p


def test_tick_parse_is_a_single_scan_and_filter(spark):
    p = plan(ticks.tick_parse(spark, root()))
    assert "Exchange" not in p and "Python" not in p


def test_scans_read_only_needed_columns(spark):
    p = plan(prints.buy_sell_imbalance(spark, root()))
    read = p[p.index("ReadSchema"):].split("\n")[0] if "ReadSchema" in p else ""
    assert "conditions" not in read and "venue" not in read
    sma = plan(bars.instrument_sma(spark, root()))
    assert "PushedFilters" in sma


def test_pane_and_direct_windows_agree_for_large_fanout(spark):
    rows = [(i * 7, float(i % 13)) for i in range(2000)]
    df = spark.createDataFrame(rows, "timestamp long, close double")
    kinds = {"sma": W.sma(), "hi": W.highest("close"), "lo": W.lowest("close")}
    a = W.window_indicators(df, kinds, size=3600, slide=60, panes=True).collect()
    b = W.window_indicators(df, kinds, size=3600, slide=60, panes=False).collect()
    key = lambda r: (r["window_start"], r["period"], r["hi"], r["lo"], round(r["sma"], 9))
    assert Counter(map(key, a)) == Counter(map(key, b))
    assert len(a) == len({r["window_start"] for r in a})


def test_trades_that_know_their_entry_price_move_no_bars(spark):
    """Made-up bars: each is summed up where it is, and one row per trade is shuffled."""
    rows = [("X", 60 * i, float(o), float(o + 3), float(low), float(o + 1)) for i, (o, low) in enumerate(
        [(80, 79), (81, 80), (85, 84), (90, 70), (80, 79), (70, 69), (75, 74), (90, 89), (95, 94)])]
    bars = spark.createDataFrame(rows, "symbol string, t long, open double, high double, low double, close double").select(
        "symbol", F.timestamp_seconds("t").alias("bar_start"), "open", "high", "low", "close")
    variants = S.number_variants(S.signal_variants(bars, ["symbol"], [2, 3]), ["symbol"], [2, 3])
    known = S.pick_variant(variants, F.lit(2), [2, 3]).localCheckpoint()
    trades = S.trades(known, ["symbol"], 0.125)
    plan = trades._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Window" not in plan
    want = S.trades(S.signals(bars, ["symbol"], 2), ["symbol"], 0.125)
    assert sorted(map(tuple, trades.collect())) == sorted(map(tuple, want.collect())) != []


def test_signals_of_many_lengths_take_few_passes_and_number_trades_across_blocks(spark):
    bars = spark.range(9000).select(
        F.lit("A").alias("symbol"), F.timestamp_seconds(F.col("id") * 60).alias("bar_start"),
        *[(100 + F.pmod(F.xxhash64("id"), F.lit(50))).cast("double").alias(name) for name in S.PRICE]).localCheckpoint()
    variants = S.signal_variants(bars, ["symbol"], [2, 3, 5])
    plan = variants._jdf.queryExecution().optimizedPlan().toString()
    assert sum(line.lstrip(" :+-").startswith("Window [") for line in plan.splitlines()) <= 8
    numbered = S.number_variants(variants, ["symbol"], [2, 3, 5]).localCheckpoint()
    for n in (2, 5):
        want = S.trades(S.signals(bars, ["symbol"], n), ["symbol"], 0.1)
        got = S.trades(S.pick_variant(numbered, F.lit(n), [2, 3, 5]), ["symbol"], 0.1)
        assert got.count() == want.count() > 1000 and got.exceptAll(want).count() == 0
