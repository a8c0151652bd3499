"""Per-bar indicators over each instrument's bar series.

Row-count frames and lags run in position blocks with halo rows
(:func:`tickframe.functions.series.trailing`); recursive averages run in
time chunks (:func:`tickframe.functions.series.smoothed`).  In
both, a symbol's series is split over many tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions import series
from tickframe.session import materialize

KEY = ["symbol"]
ORDER = ["bar_start"]
#: Variance below this share of the mean square is rounding, not movement.
ROUNDING = 1e-12


def trailing_indicators(bars: DataFrame, rows: int = 6, seconds: int = 360) -> DataFrame:
    """Row-count SMA, highest high and lowest low over the last ``rows`` bars
    (NULL until that many exist) and a time-range SMA over the bars with
    ``bar_start`` in ``(bar_start - seconds, bar_start]``.

    Bars of a symbol have distinct minute starts, so a ``seconds`` range
    holds at most ``seconds / 60`` rows and the halo covers it.
    """
    lookback = max(rows - 1, seconds // 60)

    def build(w: Window, part: list[str]) -> dict[str, Column]:
        frame = w.rowsBetween(-(rows - 1), 0)
        span = (Window.partitionBy(*part).orderBy(F.unix_micros("bar_start"))
                .rangeBetween(-(seconds * 1_000_000) + 1, 0))
        full = F.col("_pos") >= rows - 1
        return {"sma_6": F.when(full, F.avg("close").over(frame)),
                "high_6": F.when(full, F.max("high").over(frame)),
                "low_6": F.when(full, F.min("low").over(frame)),
                "sma_360s": F.avg("close").over(span)}

    out = series.trailing(bars.select("symbol", "bar_start", "close", "high", "low"),
                          KEY, ORDER, lookback, build)
    return out.select("symbol", "bar_start", "close", "sma_6", "high_6", "low_6", "sma_360s")


def minute_returns(bars: DataFrame) -> DataFrame:
    """Simple and log return between consecutive bars of each symbol; NULL when
    either close is not positive.  A return spans any gap before its bar."""
    prev = series.previous(bars.select("symbol", "bar_start", "close"), KEY, ORDER,
                           {"prev_start": F.col("bar_start"), "_pc": F.col("close")})
    ok = (F.col("close") > 0) & (F.col("_pc") > 0)
    return (prev.where(F.col("prev_start").isNotNull())
            .select("symbol", "bar_start", "prev_start",
                    F.when(ok, F.col("close") / F.col("_pc") - 1).alias("ret"),
                    F.when(ok, F.log(F.col("close") / F.col("_pc"))).alias("log_ret")))


def realized_volatility(returns: DataFrame) -> DataFrame:
    """Per symbol and UTC date of the later bar: count of log returns, square
    root of their summed squares and absolute summed move."""
    r = returns.where(F.col("log_ret").isNotNull())
    return (r.groupBy("symbol", F.to_date("bar_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_returns"),
                 F.sqrt(F.sum(F.col("log_ret") * F.col("log_ret"))).alias("realized_vol"),
                 F.abs(F.sum("log_ret")).alias("abs_move")))


def rolling_volatility(returns: DataFrame, n: int = 60) -> DataFrame:
    """Sample standard deviation of the last ``n`` log returns of each symbol."""
    r = returns.where(F.col("log_ret").isNotNull()).select("symbol", "bar_start", "log_ret")

    def build(w: Window, part: list[str]) -> dict[str, Column]:
        return {"vol_60": F.when(F.col("_pos") >= n - 1,
                                 F.stddev_samp("log_ret").over(w.rowsBetween(-(n - 1), 0)))}

    return series.trailing(r, KEY, ORDER, n - 1, build).select("symbol", "bar_start", "vol_60")


def volume_spikes(bars: DataFrame, n: int = 60, factor: float = 5.0) -> DataFrame:
    """Bars whose volume exceeds ``factor`` times the mean volume of the ``n``
    previous bars (defined once ``n`` previous bars exist)."""

    def build(w: Window, part: list[str]) -> dict[str, Column]:
        return {"trailing_mean": F.when(F.col("_pos") >= n,
                                        F.avg("volume").over(w.rowsBetween(-n, -1)))}

    out = series.trailing(bars.select("symbol", "bar_start", "volume"), KEY, ORDER, n, build)
    return (out.where(F.col("volume").isNotNull() & (F.col("trailing_mean") > 0)
                      & (F.col("volume") > factor * F.col("trailing_mean")))
            .select("symbol", "bar_start", "volume", "trailing_mean",
                    (F.col("volume") / F.col("trailing_mean")).alias("ratio")))


def bollinger_bands(bars: DataFrame, n: int = 20, width: float = 2.0) -> DataFrame:
    """``n``-bar mean close with bands ``width`` population deviations away."""

    def build(w: Window, part: list[str]) -> dict[str, Column]:
        frame = w.rowsBetween(-(n - 1), 0)
        full = F.col("_pos") >= n - 1
        return {"mid": F.when(full, F.avg("close").over(frame)),
                "sd": F.when(full, F.stddev_pop("close").over(frame))}

    out = series.trailing(bars.select("symbol", "bar_start", "close"), KEY, ORDER, n - 1, build)
    upper = F.col("mid") + width * F.col("sd")
    lower = F.col("mid") - width * F.col("sd")
    return (out.select("symbol", "bar_start", "close", "mid", "sd", upper.alias("upper"),
                       lower.alias("lower"))
            .withColumn("pct_b", F.when(F.col("upper") != F.col("lower"),
                                        (F.col("close") - F.col("lower"))
                                        / (F.col("upper") - F.col("lower")))))


def ema(bars: DataFrame, n: int = 20, column: str = "close", name: str = "ema_20") -> DataFrame:
    """Exponential moving average, seeded with the first value; gaps between
    bars neither reset nor decay it."""
    return series.smoothed(bars, KEY, "bar_start", {name: (2.0 / (n + 1), F.col(column))})


def _previous_close(bars: DataFrame) -> DataFrame:
    return series.previous(bars, KEY, ORDER, {"_pc": F.col("close")})


def rsi(bars: DataFrame, n: int = 14) -> DataFrame:
    """Relative strength index with Wilder smoothing: the first average is the
    plain mean of the first ``n`` gains and losses (at bar ``n + 1``), later
    ones ``(previous * (n - 1) + current) / n``."""
    d = F.col("close") - F.col("_pc")
    gain = F.coalesce(F.greatest(d, F.lit(0.0)), F.lit(0.0))
    loss = F.coalesce(F.greatest(-d, F.lit(0.0)), F.lit(0.0))
    b = _previous_close(bars.select("symbol", "bar_start", "close"))
    b = b.withColumn("_gain", gain).withColumn("_loss", loss)
    b = series.running(b, KEY, ORDER, {"_pos": ("count", F.lit(1)),
                                       "_cg": ("sum", F.col("_gain")),
                                       "_cl": ("sum", F.col("_loss"))})
    p = F.col("_pos") - 1

    def averaged(x: str, total: str):
        return 1.0 / n, F.when(p > n, F.col(x)).when(p == n, F.col(total) / n)

    s = series.smoothed(b.withColumn("_p", p), KEY, "bar_start",
                        {"_ag": averaged("_gain", "_cg"), "_al": averaged("_loss", "_cl")})
    ag, al = F.col("_ag"), F.col("_al")
    value = (F.when(al == 0, F.when(ag > 0, F.lit(100.0)).otherwise(F.lit(50.0)))
             .otherwise(100.0 - 100.0 / (1.0 + ag / al)))
    return s.select("symbol", "bar_start", F.when(F.col("_p") >= n, value).alias("rsi_14"))


def atr(bars: DataFrame, n: int = 14) -> DataFrame:
    """Average true range with Wilder smoothing: NULL for the first ``n - 1``
    bars, the mean of the first ``n`` true ranges at bar ``n``."""
    b = _previous_close(bars.select("symbol", "bar_start", "high", "low", "close"))
    hl = F.col("high") - F.col("low")
    tr = F.when(F.col("_pc").isNull(), hl).otherwise(
        F.greatest(hl, F.abs(F.col("high") - F.col("_pc")), F.abs(F.col("low") - F.col("_pc"))))
    b = b.withColumn("tr", tr)
    b = series.running(b, KEY, ORDER, {"_pos": ("count", F.lit(1)), "_ct": ("sum", F.col("tr"))})
    p = F.col("_pos") - 1
    x = F.when(p > n - 1, F.col("tr")).when(p == n - 1, F.col("_ct") / n)
    s = series.smoothed(b.withColumn("_p", p), KEY, "bar_start", {"_atr": (1.0 / n, x)})
    return s.select("symbol", "bar_start", "tr",
                    F.when(F.col("_p") >= n - 1, F.col("_atr")).alias("atr_14"))


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """MACD line (fast minus slow EMA of close), its signal EMA and histogram."""
    c = F.col("close")
    lines = series.smoothed(bars.select("symbol", "bar_start", "close"), KEY, "bar_start",
                            {"_fast": (2.0 / (fast + 1), c), "_slow": (2.0 / (slow + 1), c)})
    line = materialize(lines.select("symbol", "bar_start", (F.col("_fast") - F.col("_slow")).alias("macd")))
    sig = ema(line, signal, "macd", "signal")
    return sig.select("symbol", "bar_start", "macd", "signal",
                      (F.col("macd") - F.col("signal")).alias("histogram"))


_PAIR_SCHEMA = T.StructType([
    T.StructField("symbol_a", T.StringType()), T.StructField("symbol_b", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("sa", T.DoubleType()),
    T.StructField("sb", T.DoubleType()), T.StructField("saa", T.DoubleType()),
    T.StructField("sbb", T.DoubleType()), T.StructField("sab", T.DoubleType())])


def _pair_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """Matched-minute sums for every symbol pair of one (day, block pair) group,
    as masked matrix products of the minutes-by-symbols return matrix."""
    wide = pdf.pivot_table(index="bar_start", columns="symbol", values="x", aggfunc="first")
    syms = list(wide.columns)
    block_of = pdf.groupby("symbol")["_blk"].first()
    x = wide.to_numpy(float)
    m = ~np.isnan(x)
    x0 = np.where(m, x, 0.0)
    mf = m.astype(float)
    n = mf.T @ mf
    sa = x0.T @ mf
    saa = (x0 * x0).T @ mf
    sab = x0.T @ x0
    ia, ib = np.triu_indices(len(syms), k=1)
    if pdf["_b1"].iloc[0] != pdf["_b2"].iloc[0]:
        # Pairs inside one block belong to that block's own group.
        blk = block_of.reindex(syms).to_numpy()
        cross = blk[ia] != blk[ib]
        ia, ib = ia[cross], ib[cross]
    order = np.array(syms, dtype=object)
    a_names, b_names = order[ia], order[ib]
    swap = np.array([a.encode() > b.encode() for a, b in zip(a_names, b_names)], dtype=bool)
    out = pd.DataFrame({
        "symbol_a": np.where(swap, b_names, a_names), "symbol_b": np.where(swap, a_names, b_names),
        "n": n[ia, ib].astype(np.int64),
        "sa": np.where(swap, sa.T[ia, ib], sa[ia, ib]),
        "sb": np.where(swap, sa[ia, ib], sa.T[ia, ib]),
        "saa": np.where(swap, saa.T[ia, ib], saa[ia, ib]),
        "sbb": np.where(swap, saa[ia, ib], saa.T[ia, ib]),
        "sab": sab[ia, ib]})
    return out[out["n"] > 0]


def return_correlation(returns: DataFrame, symbols: int, min_matches: int = 30,
                       block_symbols: int = 256) -> DataFrame:
    """Pearson correlation of log returns for every symbol pair, over the
    minutes both have a return; pairs with fewer than ``min_matches`` matched
    minutes are left out.  ``symbols`` is about how many there are.  The
    correlation is NULL where either side's returns don't vary beyond rounding.

    Instead of joining every minute's returns with each other (all pairs per
    minute), symbols are hashed into blocks of about ``block_symbols`` and
    each day's returns of a block pair are multiplied as dense matrices in one
    pandas task, giving six sums per pair and day; the sums are then added up
    per pair.  Each row is copied once per block, not once per symbol.
    """
    r = (returns.where(F.col("log_ret").isNotNull())
         .select("symbol", "bar_start", F.col("log_ret").alias("x")))
    blocks = max(1, math.ceil(symbols / block_symbols))
    blk = F.pmod(F.xxhash64("symbol"), F.lit(blocks))
    day = F.to_date("bar_start")
    tagged = r.withColumn("_blk", blk).withColumn("_day", day)
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other")
    spread = (tagged.select("*", other)
              .select("symbol", "bar_start", "x", "_day", "_blk",
                      F.least("_blk", "_other").alias("_b1"),
                      F.greatest("_blk", "_other").alias("_b2")))
    sums = spread.groupBy("_day", "_b1", "_b2").applyInPandas(_pair_sums, _PAIR_SCHEMA)
    totals = (sums.groupBy("symbol_a", "symbol_b")
              .agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")]))
    n = F.col("n").cast("double")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    va = n * F.col("saa") - F.col("sa") * F.col("sa")
    vb = n * F.col("sbb") - F.col("sb") * F.col("sb")
    varies = (va > ROUNDING * n * F.col("saa")) & (vb > ROUNDING * n * F.col("sbb"))
    corr = F.when(varies, cov / F.sqrt(va * vb))
    return totals.where(F.col("n") >= min_matches).select("symbol_a", "symbol_b", "n",
                                                          corr.alias("corr"))
