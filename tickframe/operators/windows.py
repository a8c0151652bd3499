"""Sliding event-time windows and the indicators computed over them.

A window is ``[start, start + size)`` with ``start`` a multiple of ``slide``;
an element at time ``t`` falls into the ``size / slide`` windows starting at
``floor(t / slide) * slide - k * slide``.  With the defaults (360 s long,
60 s slide) each tick joins six windows and each non-empty window gives one
row; gaps are never filled.

Indicators are mergeable aggregates.  By default each element is copied into its windows and Spark's
map-side partial aggregation merges a window's elements before the single
exchange; measured on tick exports this beats pre-aggregating panes, which
costs a second shuffle.  With ``panes``, for windows many slides long, elements are first aggregated per ``slide``-long pane
and only pane partials are copied into windows ("No Pane, No Gain", Li et
al., SIGMOD Record 2005), so the copy step shrinks by the pane density.
Times are integer epoch seconds throughout, which also keeps far-future
millisecond timestamps inside the arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Indicator:
    """A named, mergeable indicator over the elements of a window.

    ``kind`` is one of ``mean`` (sum / count, NaN propagating), ``max``,
    ``min`` or ``weighted_mean`` (sum(x * w) / sum(w) over elements with a
    non-null weight; NULL when that sum is 0 or no element has a weight).
    """

    kind: str
    column: str
    weight: str | None = None


def sma(column: str = "close") -> Indicator:
    return Indicator("mean", column)


def highest(column: str = "high") -> Indicator:
    return Indicator("max", column)


def lowest(column: str = "low") -> Indicator:
    return Indicator("min", column)


def weighted_mean(column: str = "close", weight: str = "volume") -> Indicator:
    return Indicator("weighted_mean", column, weight)


def _partials(name: str, ind: Indicator) -> list[Column]:
    x = F.col(ind.column)
    if ind.kind == "mean":
        return [F.sum(x).alias(f"{name}__s"), F.count(x).alias(f"{name}__n")]
    if ind.kind == "max":
        return [F.max(x).alias(f"{name}__m")]
    if ind.kind == "min":
        return [F.min(x).alias(f"{name}__m")]
    if ind.kind == "weighted_mean":
        w = F.col(ind.weight)
        return [F.sum(F.when(w.isNotNull(), x * w)).alias(f"{name}__s"),
                F.sum(w).alias(f"{name}__w")]
    raise ValueError(f"unknown indicator kind {ind.kind!r}")


def _merge(name: str, ind: Indicator) -> list[Column]:
    if ind.kind == "mean":
        return [F.sum(f"{name}__s").alias(f"{name}__s"), F.sum(f"{name}__n").alias(f"{name}__n")]
    if ind.kind == "max":
        return [F.max(f"{name}__m").alias(f"{name}__m")]
    if ind.kind == "min":
        return [F.min(f"{name}__m").alias(f"{name}__m")]
    return [F.sum(f"{name}__s").alias(f"{name}__s"), F.sum(f"{name}__w").alias(f"{name}__w")]


def _final(name: str, ind: Indicator) -> Column:
    if ind.kind == "mean":
        return (F.col(f"{name}__s") / F.col(f"{name}__n")).alias(name)
    if ind.kind in ("max", "min"):
        return F.col(f"{name}__m").alias(name)
    w = F.col(f"{name}__w")
    return F.when(w != 0, F.col(f"{name}__s") / w).alias(name)


def window_indicators(ticks: DataFrame, indicators: dict[str, Indicator] | None = None,
                      time_col: str = "timestamp", by: tuple[str, ...] = (),
                      size: int = 360, slide: int = 60, panes: bool = False,
                      floor_latest_at_zero: bool = False) -> DataFrame:
    """One row per key and non-empty sliding window.

    Returns ``*by, window_start, timestamp, period`` and one column per
    indicator.  ``time_col`` holds integer epoch seconds; ``window_start`` and
    ``timestamp`` (the latest element time in the window) are epoch seconds
    too.  ``period`` counts the window's elements, duplicates included.  With
    ``floor_latest_at_zero`` the latest time never reports below 0.
    ``panes`` adds the pane step, which pays off when ``size`` is many slides.
    """
    if size <= 0 or slide <= 0 or size % slide:
        raise ValueError("window size must be a positive multiple of the slide")
    indicators = indicators if indicators is not None else {"sma": sma()}
    t = F.col(time_col)
    pane = (t - F.pmod(t, F.lit(slide))).alias("_pane")
    by_cols = [F.col(c) for c in by]

    if panes:
        partial = [F.max(t).alias("_latest"), F.count(F.lit(1)).alias("_period")]
        for name, ind in indicators.items():
            partial += _partials(name, ind)
        paned = ticks.groupBy(*by_cols, pane).agg(*partial)
        merge = [F.max("_latest").alias("_latest"), F.sum("_period").alias("_period")]
        for name, ind in indicators.items():
            merge += _merge(name, ind)
    else:
        paned = ticks.select(*by_cols, pane, t.alias("_latest"), F.lit(1).cast("long")
                             .alias("_period"),
                             *{c: F.col(c) for ind in indicators.values()
                               for c in (ind.column, ind.weight) if c}.values())
        merge = [F.max("_latest").alias("_latest"), F.count(F.lit(1)).alias("_period")]
        for name, ind in indicators.items():
            merge += _partials(name, ind)

    k = F.explode(F.sequence(F.lit(0), F.lit(size // slide - 1))).alias("_k")
    spread = (paned.select("*", k)
              .withColumn("window_start", F.col("_pane") - F.col("_k") * F.lit(slide)))
    windows = spread.groupBy(*by_cols, F.col("window_start")).agg(*merge)
    latest = F.greatest(F.col("_latest"), F.lit(0)) if floor_latest_at_zero else F.col("_latest")
    return windows.select(*by_cols, "window_start", latest.alias("timestamp"),
                          F.col("_period").cast("int").alias("period"),
                          *[_final(name, ind) for name, ind in indicators.items()])


def indicator_map(windows: DataFrame, names: dict[str, str]) -> Column:
    """A ``MAP<STRING, STRUCT<name, value>>`` of indicator columns, keyed by
    display name (``{"SMA": "sma"}`` maps column ``sma`` under ``SMA``)."""
    entries = []
    for label, column in names.items():
        entries += [F.lit(label), F.struct(F.lit(label).alias("name"),
                                           F.col(column).cast("double").alias("value"))]
    return F.create_map(*entries)


def lookup(indicators: Column, name: str) -> Column:
    """The value of one named indicator; NULL when the map lacks it."""
    return indicators[name]["value"]


def result_line(timestamp: Column, period: Column, value: Column) -> Column:
    """A window result as text ``timestamp,period,value`` in Java notation."""
    return F.concat_ws(",", timestamp.cast("string"), period.cast("string"),
                       value.cast("string"))
