"""Vendor minute bars: resolve deliveries, validate, resample and fill gaps.

The feed delivers a bar per symbol and minute, sometimes twice as identical
copies and sometimes again as a correction with a higher ``revision``.  The
current version of a bar is the delivered row with the highest revision and,
among rows sharing it, the latest ``received_at``: a ``max`` over a struct
ordered that way, which Spark aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions import series
from tickframe.session import materialize

BAR_COLUMNS = ["symbol", "bar_start", "open", "high", "low", "close", "volume", "trades",
               "revision", "received_at"]
_PAYLOAD = ["open", "high", "low", "close", "volume", "trades"]


def latest_bars(bars: DataFrame) -> DataFrame:
    """One current row per ``(symbol, bar_start)``, all columns copied from it."""
    newest = F.max(F.struct("revision", "received_at", *_PAYLOAD)).alias("_v")
    return (bars.groupBy("symbol", "bar_start").agg(newest)
            .select("symbol", "bar_start", *[F.col(f"_v.{c}").alias(c) for c in _PAYLOAD],
                    F.col("_v.revision").alias("revision"),
                    F.col("_v.received_at").alias("received_at")))


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def price_fault() -> Column:
    """The first failed check of a row's prices, or NULL when all pass."""
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    return (F.when(~(_finite(o) & _finite(h) & _finite(l) & _finite(c)), F.lit("non_finite"))
            .when(h < l, F.lit("high_below_low"))
            .when((o < l) | (o > h) | (c < l) | (c > h), F.lit("outside_range")))


def invalid_reason(bars: DataFrame) -> Column:
    """The first failed check of a bar, or NULL when it is valid."""
    return F.coalesce(price_fault(), F.when(F.col("volume") < 0, F.lit("negative_volume")))


def clean_bars(current: DataFrame) -> DataFrame:
    """Current bars that pass every check."""
    return current.where(invalid_reason(current).isNull())


def quarantined_bars(current: DataFrame) -> DataFrame:
    """Current bars failing a check, with the first failed check as ``reason``."""
    return (current.withColumn("reason", invalid_reason(current))
            .where(F.col("reason").isNotNull())
            .select("symbol", "bar_start", "revision", "reason"))


def duplicate_bars(bars: DataFrame) -> DataFrame:
    """Keys delivered more than once: deliveries, distinct rows, versions, arrivals.

    Identical rows are first counted per full row (NaN equals NaN and NULL
    equals NULL under Spark's grouping), then per key; both steps aggregate
    partially, so a key with many copies is never gathered in one place.
    """
    per_row = bars.groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("symbol", "bar_start")
            .agg(F.sum("_n").alias("deliveries"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.max("revision").alias("max_revision"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .where(F.col("deliveries") > 1))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def late_first_versions(bars: DataFrame, bar_seconds: int = 60,
                        tolerance_seconds: int = 60) -> DataFrame:
    """First versions that arrived more than ``tolerance_seconds`` after their
    bar closed: ``delay_seconds`` counts from the bar's end."""
    first = (bars.where(F.col("revision") == 1).groupBy("symbol", "bar_start")
             .agg(F.min("received_at").alias("received_at")))
    delay = seconds_between(F.col("received_at"), F.col("bar_start")) - bar_seconds
    return (first.withColumn("delay_seconds", delay)
            .where(F.col("delay_seconds") > tolerance_seconds))


def resample(bars: DataFrame, unit: str = "hour") -> DataFrame:
    """Roll bars up to ``unit`` (``hour``, ``day``, ...) per symbol: open of the
    earliest bar, close of the latest, extreme high and low, summed volume and
    trades (NULL when all are NULL) and the number of bars."""
    start = F.date_trunc(unit, "bar_start").alias("bar_start")
    return (bars.groupBy("symbol", start)
            .agg(F.min(F.struct("bar_start", "open"))["open"].alias("open"),
                 F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max(F.struct("bar_start", "close"))["close"].alias("close"),
                 F.sum("volume").alias("volume"),
                 F.sum(F.col("trades").cast("long")).alias("trades"),
                 F.count(F.lit(1)).alias("minutes")))


def gaps(bars: DataFrame, bar_seconds: int = 60) -> DataFrame:
    """Missing stretches between consecutive bars of each symbol."""
    prev = series.previous(bars.select("symbol", "bar_start"), ["symbol"], ["bar_start"],
                           {"_prev": F.col("bar_start")})
    gap_start = F.col("_prev") + F.make_interval(secs=F.lit(bar_seconds))
    return (prev.where(F.col("_prev").isNotNull())
            .where(seconds_between(F.col("bar_start"), F.col("_prev")) > bar_seconds)
            .select("symbol", gap_start.alias("gap_start"), F.col("bar_start").alias("gap_end"))
            .withColumn("missing_minutes",
                        (seconds_between(F.col("gap_end"), F.col("gap_start")) / bar_seconds)
                        .cast("long")))


def fill_gaps(bars: DataFrame, chunk_seconds: int = series.DAY) -> DataFrame:
    """A bar for every minute from each symbol's first to its last bar.

    The bar that ends a gap adds the minutes before it, with the close of the bar
    before the gap as open, high, low and close, volume 0 and trades 0.  So gaps
    are filled wherever their bars lie, without a table of all minutes.
    """
    own = bars.select("symbol", "bar_start", *_PAYLOAD)
    before = series.previous(own, ["symbol"], ["bar_start"],
                             {"_start": F.col("bar_start"), "_close": F.col("close")}, chunk_seconds)
    minute = F.expr("INTERVAL 1 MINUTE")
    missing = F.when(F.col("bar_start") > F.col("_start") + minute,
                     F.sequence(F.col("_start") + minute, F.col("bar_start") - minute, minute))
    minutes = F.concat(F.coalesce(missing, F.array().cast("array<timestamp>")), F.array("bar_start"))
    filled = F.col("_minute") < F.col("bar_start")
    return before.select("*", F.explode(minutes).alias("_minute")).select(
        "symbol", F.col("_minute").alias("bar_start"),
        *[F.when(filled, F.col("_close")).otherwise(F.col(c)).alias(c) for c in ("open", "high", "low", "close")],
        F.when(filled, F.lit(0.0)).otherwise(F.col("volume")).alias("volume"),
        F.when(filled, F.lit(0)).otherwise(F.col("trades")).cast("int").alias("trades"),
        filled.alias("filled"))


def session_coverage(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Share of each day's session minutes that have a bar, per instrument.

    Crypto pairs trade around the clock, everything else from 14:30 to 21:00 UTC
    on weekdays.  Days run from the first to the last bar of any symbol, so an
    instrument without bars has days with none covered.  Bars are counted per
    symbol and day first; only these counts meet the instruments.
    """
    on_minute = F.col("bar_start") == F.date_trunc("minute", "bar_start")
    minute_of_day = F.hour("bar_start") * 60 + F.minute("bar_start")
    in_session = on_minute & minute_of_day.between(14 * 60 + 30, 21 * 60 - 1)
    counts = materialize(bars.groupBy("symbol", F.to_date("bar_start").alias("day")).agg(
        F.count(F.when(on_minute, 1)).alias("_all_day"), F.count(F.when(in_session, 1)).alias("_in_session")))
    first, last = (F.lit(d).cast("date") for d in counts.agg(F.min("day"), F.max("day")).first())
    crypto = F.col("asset_class") == "crypto"
    days = instruments.select("instrument_id", "symbol", "asset_class", F.explode(F.sequence(first, last)).alias("day"))
    covered = F.coalesce(F.when(crypto, F.col("_all_day")).otherwise(F.col("_in_session")), F.lit(0))
    return (days.where(crypto | F.weekday("day").between(0, 4)).join(counts, ["symbol", "day"], "left")
            .select("instrument_id", "symbol", "day", F.when(crypto, 1440).otherwise(390).cast("long").alias("expected"),
                    covered.cast("long").alias("covered"))
            .withColumn("coverage", F.col("covered") / F.col("expected")))
