"""Rules that hold exactly: averages at their first bar, signals, filled gaps."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickframe.operators import bars as B
from tickframe.operators import indicators as I
from tickframe.plans import bars, strategy


def minute_bars(spark, closes):
    """Bars of one symbol at the given minutes, all four prices equal; made up for the test."""
    rows = [("A", minute * 60, float(close)) for minute, close in closes.items()]
    return spark.createDataFrame(rows, "symbol string, t long, close double").select(
        "symbol", F.timestamp_seconds("t").alias("bar_start"), *[F.col("close").alias(c) for c in ("open", "high", "low", "close")],
        F.lit(3.0).alias("volume"), F.lit(2).alias("trades"))


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_signal_is_close_above_the_returned_average(spark, store):
    out = strategy.strategy_signals(spark, os.path.join(data_dir(), store))
    assert out.where("signal != coalesce(close > sma, false)").count() == 0


def test_averages_start_with_the_first_close(spark):
    clean = bars.clean(spark, os.path.join(data_dir(), "sf0.01")).select("symbol", "bar_start", "close")
    first = clean.groupBy("symbol").agg(F.min("bar_start").alias("bar_start"))
    assert I.ema(clean).join(first, ["symbol", "bar_start"]).where("ema_20 != close").count() == 0
    assert I.macd(clean).join(first, ["symbol", "bar_start"]).where("macd != 0 or signal != 0").count() == 0


def test_gap_takes_the_close_before_it_across_days(spark):
    out = B.fill_gaps(minute_bars(spark, {1438: 5, 1439: 7, 1442: 9})).orderBy("bar_start").collect()
    assert [(r.open, r.close, r.volume, r.trades, r.filled) for r in out] == [
        (5, 5, 3, 2, False), (7, 7, 3, 2, False), (7, 7, 0, 0, True), (7, 7, 0, 0, True), (9, 9, 3, 2, False)]


def test_gap_filling_shuffles_by_symbol_and_day_only(spark):
    filled = B.fill_gaps(minute_bars(spark, {0: 1, 5: 2}))
    assert "SinglePartition" not in filled._jdf.queryExecution().executedPlan().toString()


def test_returns_that_never_change_have_no_correlation(spark):
    rows = [(s, m, 0.1 if s == "A" else m % 7 / 100) for s in "AB" for m in range(40)]
    returns = spark.createDataFrame(rows, "symbol string, t long, log_ret double").withColumn("bar_start", F.timestamp_seconds(F.col("t") * 60))
    pair, = I.return_correlation(returns, symbols=2).collect()
    assert (pair.n, pair["corr"]) == (40, None)
