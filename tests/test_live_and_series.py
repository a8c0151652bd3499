"""Live decisions against a replay of the feed, and tick series under any order of loads."""

from __future__ import annotations

import os
from collections import defaultdict
from functools import reduce
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck_for
from tests.frames import assert_frames_match
from tickframe.operators import bars as B
from tickframe.plans import tick_series
from tickframe.plans.ticks import enrich_by_file_windows, tick_lines
from tickframe.sources.tables import read_table
from tickframe.streaming import live, tick_windows


def replay(rows) -> dict:
    """Decisions by symbol and bar, made one arrival time after another."""
    known, latest, out = defaultdict(dict), {}, {}
    by_time = defaultdict(list)
    for r in rows:
        by_time[r["received_at"], r["symbol"]].append(r)
    for (at, symbol), group in sorted(by_time.items()):
        for r in group:
            old = known[symbol].get(r["bar_start"])
            if old is None or (old["revision"], old["received_at"]) <= (r["revision"], at):
                known[symbol][r["bar_start"]] = r
        start = max(r["bar_start"] for r in group)
        if symbol not in latest or start > latest[symbol]:
            latest[symbol] = start
            if known[symbol][start]["ok"]:
                closes = [known[symbol][s]["close"] for s in sorted(known[symbol]) if known[symbol][s]["ok"]][-6:]
                sma = sum(closes) / 6 if len(closes) == 6 else None
                out[symbol, start] = at, closes[-1], sma, sma is not None and closes[-1] - sma > 1e-12 * closes[-1]
    return out


@pytest.mark.parametrize(("store", "days"), [("odd", [40]), ("odd", [5, 6, 14, 40]), ("sf0.01", [10, 40])])
def test_live_signals_match_a_replay_in_any_batches(spark, tmp_path, store, days):
    feed = read_table(spark, os.path.join(data_dir(), store), "bars_1m")
    want = replay(feed.withColumn("ok", B.invalid_reason(feed).isNull()).collect())
    before = 0
    for day in days:  # the stream stops and starts again between pieces
        since = F.datediff("received_at", F.lit("2024-03-04"))
        feed.where((since >= before) & (since < day)).write.mode("append").parquet(f"{tmp_path}/source")
        live.run_live_signals(spark, f"{tmp_path}/source", f"{tmp_path}/sink", f"{tmp_path}/checkpoint", files_per_trigger=1000)
        before = day
    rows = spark.read.parquet(f"{tmp_path}/sink").collect()
    got = {(r["symbol"], r["bar_start"]): (r["decided_at"], r["close"], r["sma"], r["signal"]) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    for key, (at, close, sma, signal) in want.items():
        assert got[key][:2] == (at, close) and got[key][3] == signal and got[key][2] == (None if sma is None else pytest.approx(sma))


class Days(dict):
    """A state of days that counts how often they are listed."""

    listed = 0

    def keys(self):
        self.listed += 1
        return iter(list(super().keys()))

    def exists(self):
        return bool(self)

    containsKey, getValue, updateValue = dict.__contains__, dict.__getitem__, dict.__setitem__


def test_live_signals_list_the_known_days_once_for_all_new_bars():
    day = live.DAY
    signals, known = live.LiveSignals(), Days({(n,): ([n * day], [0], [n * day], [float(n)]) for n in range(10)})
    signals.stored, signals.latest = known, SimpleNamespace(exists=lambda: True, get=lambda: (9 * day,), update=lambda value: None)
    starts = [n * day for n in range(10, 200)]
    feed = pd.DataFrame({"start": starts, "received": starts, "revision": 0, "close": [s / day for s in starts], "valid": True})
    made = pd.concat(signals.handleInputRows(("A",), iter([feed]), None))
    assert made["sma"].tolist() == [n - 2.5 for n in range(10, 200)] and len(known) == 200
    assert known.listed == 1


def test_tick_series_is_the_same_for_any_loads(spark, tmp_path):
    root = os.path.join(data_dir(), "odd")
    lines = tick_lines(spark, root)
    want = duck_for(root).execute(tick_series.ONE_TICK_PER_TIMESTAMP_SQL).df()
    orders = [
        [(lines, "%")],
        [(lines, "%2.csv"), (lines.where("line_no < 90"), "%"), (lines, "%"), (lines, "%1.csv")],
    ]
    for number, loads in enumerate(orders):
        table = f"{tmp_path}/{number}"
        for some, pattern in loads:
            series = tick_series.load_ticks(spark, some, table, pattern)
        assert_frames_match(series.toPandas(), want)
        bad = tick_series.read_quarantine(spark, table)
        good = lines.join(series.select("path", "line_no"), ["path", "line_no"], "left_anti")
        assert bad.count() == bad.select("path", "line_no").distinct().count() > 0
        assert bad.join(good, ["path", "line_no", "value"], "left_anti").count() == 0
    assert tick_series.load_ticks(spark, lines, f"{tmp_path}/none", "nothing").count() == 0
    assert tick_series.read_quarantine(spark, f"{tmp_path}/none").count() == 0


def test_tick_windows_equal_the_batch_job_after_every_end(spark, tmp_path):
    lines = tick_lines(spark, os.path.join(data_dir(), "odd"))
    seen = []
    for part in (2, 0, 1):  # lines in no order of time; the stream stops between parts
        piece = lines.where(F.pmod(F.xxhash64("path", "line_no"), F.lit(3)) == part)
        piece.repartition(2).write.mode("append").parquet(f"{tmp_path}/source")
        tick_windows.run_tick_windows(spark, f"{tmp_path}/source", f"{tmp_path}/table", f"{tmp_path}/checkpoint")
        seen.append(piece)
        want = enrich_by_file_windows(reduce(DataFrame.unionByName, seen))
        assert_frames_match(tick_windows.read_tick_windows(spark, f"{tmp_path}/table").toPandas(), want.toPandas())
