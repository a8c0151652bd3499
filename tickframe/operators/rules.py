"""Strategies with one rule to enter and another to leave.

Each rule is a latch: a bar that meets the entry condition turns the signal on, one
that meets the exit condition turns it off, and any other bar leaves it as it was.  So
the signal is the latest of these events, which is carried over time chunks like any
running value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import series
from tickframe.operators import indicators as I
from tickframe.operators import strategy as S
from tickframe.session import materialize

KEY = ["rule", "symbol"]
#: Differences below this share of the price are rounding.
ROUNDING = 1e-12
#: Bars that a breakout has to exceed.
BREAKOUT_BARS = 20


def _above(one: Column, two: Column, scale: Column) -> Column:
    return one - two > ROUNDING * scale


def rule_events(bars: DataFrame, chunk_seconds: int = 60 * series.DAY) -> DataFrame:
    """Every bar once for each rule, with ``turn``: true where the bar meets the
    rule's entry condition, false where it meets the exit condition, else NULL.

    ``rsi`` enters below 30 and leaves above 70; ``macd`` follows the MACD line above
    and below its signal line; ``bands`` enters below the lower Bollinger band and
    leaves above the middle; ``breakout`` enters above the highest high and leaves
    below the lowest low of the bars before.  A condition on an indicator that isn't
    known yet is false.
    """

    def extremes(w: Window, part: list[str]) -> dict[str, Column]:
        frame, full = w.rowsBetween(-BREAKOUT_BARS, -1), F.col("_pos") >= BREAKOUT_BARS
        return {"_highest": F.when(full, F.max("high").over(frame)), "_lowest": F.when(full, F.min("low").over(frame))}

    wide = series.trailing(bars, ["symbol"], ["bar_start"], BREAKOUT_BARS, extremes, chunk_seconds=chunk_seconds).drop("_pos")
    for one in (I.rsi(bars), I.macd(bars), I.bollinger_bands(bars).select("symbol", "bar_start", "mid", "lower")):
        wide = wide.join(materialize(one), ["symbol", "bar_start"])
    close, unit = F.col("close"), F.lit(1.0)
    rules = {
        "rsi": (_above(F.lit(30.0), F.col("rsi_14"), unit * 100), _above(F.col("rsi_14"), F.lit(70.0), unit * 100)),
        "macd": (_above(F.col("macd"), F.col("signal"), close), _above(F.col("signal"), F.col("macd"), close)),
        "bands": (_above(F.col("lower"), close, close), _above(close, F.col("mid"), close)),
        "breakout": (close > F.col("_highest"), close < F.col("_lowest")),
    }
    turns = F.array(*[F.struct(F.lit(name).alias("rule"), F.when(enter, True).when(leave, False).alias("turn"))
                      for name, (enter, leave) in rules.items()])
    return wide.select(*bars.columns, F.explode(turns).alias("_of")).select("_of.rule", *bars.columns, "_of.turn")


def rule_signals(bars: DataFrame, chunk_seconds: int = 60 * series.DAY) -> DataFrame:
    """Signals of all rules in the form of :func:`tickframe.operators.strategy.signals`,
    keyed by rule and symbol."""
    state = series.running(rule_events(bars, chunk_seconds), KEY, ["bar_start"], {"_on": ("last", F.col("turn"))}, chunk_seconds)
    return S.signals(materialize(state.drop("turn")), KEY, 1, F.col("_on"), chunk_seconds).drop("_on", "sma")
