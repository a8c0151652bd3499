"""Golden cases: small inputs with hand-derived expected output."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickframe.operators import strategy as S
from tickframe.operators import ticks as T
from tickframe.operators import windows as W
from tickframe.plans.jobs import enrich_job, enrich_lines
from tickframe import streaming

# Made up for the test: five ticks with a gap of half an hour; each line has four
# different prices.  The windows are worked out by hand.
SPARSE = ["7290,10.5,12,9,11", "7350,11,13.5,10,12", "7400,12,12.5,8,10", "7535,9.5,10,9,9.75", "9300,20,21,19.5,20.5"]
SPARSE_EXPECTED = """7290,1,11.0
7350,2,11.5
7400,3,11.0
7400,3,11.0
7535,4,10.6875
7535,4,10.6875
7535,3,10.583333333333334
7535,2,9.875
7535,1,9.75
7535,1,9.75
9300,1,20.5
9300,1,20.5
9300,1,20.5
9300,1,20.5
9300,1,20.5
9300,1,20.5""".splitlines()


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def result_lines(spark, values):
    return Counter(r["line"] for r in enrich_lines(lines_df(spark, values)).collect())


def test_sparse_ticks_give_one_row_per_window(spark):
    assert result_lines(spark, SPARSE) == Counter(SPARSE_EXPECTED)


def test_sparse_ticks_file_to_file(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "test.csv").write_text("\n".join(SPARSE))
    enrich_job(spark, str(src), str(tmp_path / "out"))
    written = [r["value"] for r in spark.read.text(str(tmp_path / "out" / "lines")).collect()]
    assert Counter(written) == Counter(SPARSE_EXPECTED)


def test_header_and_close_column(spark):
    values = ["time,open,high,low,close", "86460,31.25,33,30.5,32"]
    assert result_lines(spark, values) == Counter({"86460,1,32.0": 6})
    ticks = T.parse_ticks(lines_df(spark, values).withColumn("line_no", F.lit(1))
                          .withColumn("path", F.lit("p")))
    exported = [r["line"] for r in T.export_lines(ticks).collect()]
    assert exported == ["86460,31.25,33.0,30.5,32.0"]


# Made up for the test: one line per acceptance rule of the tick grammar.
DIRTY_KEEP = [("60,1,2,3,4", 4.0), ("120,1,2,3,4,9,x", 4.0), ("420,1,2,3, 4 ", 4.0),
              ("+540,1,2,3,4", 4.0), ("600,NaN,NaN,NaN,NaN", float("nan")),
              ("720,1,2,3,Infinity", float("inf")), ("840,1,2,3,1e3", 1000.0),
              ("900,1,2,3,4d", 4.0), ("960,1,2,3,0x1p2", 4.0), ("1080,1,0,9,-4", -4.0),
              ("1140,1,2,3,-NaN", float("nan")), ("-60,1,2,3,4", 4.0),
              ("1712000000000,1,2,3,4", 4.0)]
DIRTY_DROP = ["Timestamp,Open,High,Low,Close", "180,1,2,3", "240,1,2,3,", "300,x,2,3,4",
              " 360,1,2,3,4", "480.0,1,2,3,4", "660,1,2,3,nan", "780,1,2,3,Inf",
              '1020,1,2,3,"4"', "9223372036854775807,1,2,3,4", "١٢,1,2,3,4", ""]


def test_dirty_lines_keep_exactly_the_readable_ones(spark):
    values = [v for v, _ in DIRTY_KEEP] + DIRTY_DROP
    lines = spark.createDataFrame([(v, i) for i, v in enumerate(values)],
                                  "value string, line_no long")
    kept = {r["line_no"]: r for r in T.parse_ticks(lines, volume=True).collect()}
    assert sorted(kept) == list(range(len(DIRTY_KEEP)))
    for i, (_, close) in enumerate(DIRTY_KEEP):
        got = kept[i]["close"]
        assert (got != got and close != close) or got == close, (i, got, close)
    assert kept[1]["volume"] == 9.0 and kept[0]["volume"] is None
    rejected = [r["value"] for r in T.reject_lines(lines).collect()]
    assert Counter(rejected) == Counter(DIRTY_DROP)
    total = enrich_lines(lines.select("value")).agg(F.sum("period")).first()[0]
    assert total == 78


def _ticks(spark, pairs):
    return lines_df(spark, [f"{t},0,0,0,{c}" for t, c in pairs])


@pytest.mark.parametrize("pairs,expected", [
    ([(600, "10"), (720, "20"), (1800, "30")],
     {"600,1,10.0": 2, "720,2,15.0": 4, "720,1,20.0": 2, "1800,1,30.0": 6}),
    ([(600, "10"), (600, "10"), (659, "40")], {"659,3,20.0": 6}),
    ([(600, "10"), (959, "20"), (960, "60")],
     {"600,1,10.0": 5, "959,2,15.0": 1, "960,2,40.0": 5, "960,1,60.0": 1}),
    ([(-61, "5")], {"0,1,5.0": 6}),
    ([(600, "10"), (660, "NaN"), (720, "30")],
     {"600,1,10.0": 1, "660,2,NaN": 1, "720,3,NaN": 4, "720,2,NaN": 1, "720,1,30.0": 1}),
    ([(600, "Infinity"), (660, "-Infinity")],
     {"600,1,Infinity": 1, "660,2,NaN": 5, "660,1,-Infinity": 1}),
    ([], {}),
], ids=["gap", "duplicates", "half_open", "before_1970", "nan", "infinities", "empty"])
def test_window_edge_cases(spark, pairs, expected):
    if not pairs:
        empty = spark.createDataFrame([], "value string")
        assert enrich_lines(empty).count() == 0
        return
    got = Counter(r["line"] for r in enrich_lines(_ticks(spark, pairs)).collect())
    assert got == Counter(expected)


def test_two_instruments_with_volume(spark):
    bars = spark.createDataFrame(
        [("A", 600, 9.0, 12.0, 8.0, 10.0, 1.0), ("A", 660, 10.0, 22.0, 9.0, 20.0, 3.0),
         ("B", 600, 99.0, 101.0, 98.0, 100.0, 0.0)],
        "instrument string, timestamp long, open double, high double, low double, "
        "close double, volume double")
    out = W.window_indicators(bars, {"sma": W.sma(), "hh": W.highest(), "ll": W.lowest(),
                                     "vw": W.weighted_mean()}, by=("instrument",), panes=False)
    rows = out.collect()
    assert len(rows) == 13 and sum(r["instrument"] == "A" for r in rows) == 7
    at600 = {r["instrument"]: r for r in rows if r["window_start"] == 600}
    a, b = at600["A"], at600["B"]
    assert (a["timestamp"], a["period"], a["sma"], a["hh"], a["ll"], a["vw"]) == \
        (660, 2, 15.0, 22.0, 8.0, 17.5)
    assert (b["timestamp"], b["period"], b["sma"], b["hh"], b["ll"], b["vw"]) == \
        (600, 1, 100.0, 101.0, 98.0, None)


# Made up for the test: bars covering an exit, a stop, a blocked re-entry, a
# gap through the stop and a stop on the entry bar; columns are timestamp,
# open, high, low, close, expected position, expected balance.
STRATEGY_BARS = [
    (0, 80, 80, 80, 80, 0, 2000), (60, 80, 80, 80, 80, 0, 2000), (120, 80, 88, 80, 86, 0, 2000),
    (180, 88, 96, 86, 95, 10, 2070), (240, 96, 110, 95, 107, 10, 2190),
    (300, 106, 106, 97, 98, 10, 2100), (360, 97, 112, 96, 110, 0, 2090),
    (420, 112, 120, 110, 116, 10, 2130), (480, 114, 122, 96, 122, 0, 1950),
    (540, 122, 123, 100, 101, 0, 1950), (600, 102, 120, 101, 119, 0, 1950),
    (660, 120, 126, 118, 125, 10, 2000), (720, 100, 104, 98, 101, 0, 1750),
    (780, 102, 130, 101, 128, 0, 1750), (840, 128, 130, 110, 122, 0, 1590)]


def test_strategy_orders_stops_and_balances(spark):
    rows = [("X", b[0]) + tuple(float(x) for x in b[1:5]) for b in STRATEGY_BARS]
    bars = (spark.createDataFrame(rows,
                                  "symbol string, t long, open double, high double, low double, "
                                  "close double")
            .withColumn("bar_start", F.timestamp_seconds("t")).drop("t"))
    sig = S.signals(bars, ["symbol"], 3)
    trade_table = S.trades(sig, ["symbol"], 0.125)
    orders = sorted((r["bar_start"].timestamp(), r["action"], r["price"])
                    for r in S.orders(trade_table, ["symbol"], 10.0).collect())
    assert [(int(t), a, p) for t, a, p in orders] == [
        (180, "BUY", 88.0), (360, "SELL", 97.0), (420, "BUY", 112.0), (480, "STOP", 98.0),
        (660, "BUY", 120.0), (720, "STOP", 100.0), (840, "BUY", 128.0), (840, "STOP", 112.0)]
    bal = S.balances(sig, trade_table, ["symbol"], 10.0, 2000.0)
    got = {int(r["bar_start"].timestamp()): (r["position"], r["balance"]) for r in bal.collect()}
    assert got == {b[0]: (float(b[5]), float(b[6])) for b in STRATEGY_BARS}
    result = S.final_balance(bal).first()
    assert result["ending_balance"] == 1590.0 and result["result"] == -410.0
    dd = S.max_drawdown(bal).first()
    assert dd["max_drawdown"] == 600.0
    assert dd["max_drawdown_ratio"] == pytest.approx(600 / 2190)


def test_enrich_stream_appends_closed_windows_across_restarts(spark, tmp_path):
    src, sink, ckpt = (str(tmp_path / n) for n in ("src", "sink", "ckpt"))
    os.makedirs(src)

    def step(name, text):
        # Files appear atomically in the watched folder.
        fd, tmp = tempfile.mkstemp(dir=str(tmp_path))
        with os.fdopen(fd, "w") as fh:
            fh.write(text)
        os.rename(tmp, os.path.join(src, name))
        streaming.run_enrich_stream(spark, src, sink, ckpt, watermark="0 seconds")
        out = spark.read.parquet(sink)
        return out.count(), out.agg(F.sum("period")).first()[0]

    # The watermark is the latest time so far; a window is written once it ends before that.
    assert step("1.txt", "\n".join(SPARSE[:4])) == (4, 9)
    assert step("2.txt", "6900,1,1,1,1000\n1712000000000,1,1,1,1") == (4, 9)
    assert step("3.txt", SPARSE[4]) == (10, 24)
    assert step("4.txt", "9900,1,1,1,1") == (16, 30)
    lines = Counter(r["line"] for r in spark.read.parquet(sink).collect())
    assert lines == Counter(SPARSE_EXPECTED)
    assert [r["timestamp"] for r in spark.read.parquet(f"{sink}-ahead").collect()] == [1712000000000]
