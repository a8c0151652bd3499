"""Trade prints: collapse re-deliveries, validate, and build OHLCV bars.

A print may be delivered several times; all copies share ``print_id`` and
every column but possibly ``received_at``.  The usable row of a print is its
earliest delivery, chosen by a ``min`` over a struct led by ``received_at``:
a partial-mergeable aggregate, so a print with many copies never gathers in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions import series
from tickframe.operators.bars import seconds_between

PRINT_COLUMNS = ["print_id", "symbol", "venue", "ts", "received_at", "price", "qty", "side",
                 "conditions"]


def first_deliveries(prints: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``print_id``: the delivery with the earliest ``received_at``.

    ``columns`` limits the payload carried through the aggregation; copies
    of a print differ only in ``received_at``, so any subset gives the same
    rows, and a narrow subset lets the scan skip wide columns such as
    ``conditions``.
    """
    wanted = [c for c in PRINT_COLUMNS if columns is None or c in columns
              or c in ("price", "qty")]
    rest = [c for c in wanted if c not in ("print_id", "received_at")]
    earliest = F.min(F.struct("received_at", *rest)).alias("_p")
    return (prints.groupBy("print_id").agg(earliest)
            .select("print_id", *[F.col(f"_p.{c}").alias(c)
                                  for c in wanted if c != "print_id"]))


def is_usable() -> Column:
    """A print with a positive price and a positive, known quantity."""
    return (F.col("price") > 0) & F.col("qty").isNotNull() & (F.col("qty") > 0)


def clean_prints(prints: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Usable prints, one row each; price outliers are kept.  ``columns``
    narrows the output (``print_id``, ``price`` and ``qty`` are always kept)."""
    return first_deliveries(prints, columns).where(is_usable())


def duplicate_prints(prints: DataFrame) -> DataFrame:
    """Prints delivered more than once, with their copies and resend delay."""
    per_arrival = (prints.groupBy("print_id", "received_at")
                   .agg(F.count(F.lit(1)).alias("_n"), F.min("symbol").alias("_symbol")))
    return (per_arrival.groupBy("print_id")
            .agg(F.min("_symbol").alias("symbol"), F.sum("_n").alias("deliveries"),
                 F.count(F.lit(1)).alias("arrivals"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .where(F.col("deliveries") > 1)
            .withColumn("resend_delay_seconds",
                        seconds_between(F.col("last_received"), F.col("first_received"))))


def late_prints(prints: DataFrame, tolerance_seconds: int = 60,
                late_code: str = "late_report") -> DataFrame:
    """Prints whose first delivery came more than ``tolerance_seconds`` after the
    trade, and whether the feed coded them late."""
    first = first_deliveries(prints, ["symbol", "ts", "received_at", "conditions"])
    delay = seconds_between(F.col("received_at"), F.col("ts"))
    flagged = F.coalesce(F.array_contains(F.col("conditions"), F.lit(late_code)), F.lit(False))
    return (first.withColumn("delay_seconds", delay)
            .where(F.col("delay_seconds") > tolerance_seconds)
            .select("print_id", "symbol", "ts", "received_at", "delay_seconds",
                    flagged.alias("flagged")))


def unknown_symbols(prints: DataFrame, instruments: DataFrame) -> DataFrame:
    """Traded symbols missing from the instrument list, with their print counts.

    The instrument list is tiny and bounded by the number of listed
    instruments; the anti join is left to the planner, which broadcasts it
    when its measured size is under the threshold.
    """
    per_symbol = (prints.groupBy("symbol")
                  .agg(F.count_distinct("print_id").alias("prints"),
                       F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    known = instruments.select("symbol").where(F.col("symbol").isNotNull())
    return per_symbol.join(known, "symbol", "left_anti")


def to_bars(prints: DataFrame, bucket: Column, by: tuple[str, ...] = ("symbol",),
            name: str = "bar_start", **more: Column) -> DataFrame:
    """OHLCV bars per key and time bucket from clean prints.

    Open is the price of the earliest print (ties to the smallest
    ``print_id``), close that of the latest (ties to the largest), high and low
    the extremes, volume the summed quantity, notional the summed
    ``price * qty`` and trades the number of prints.  Every aggregate is
    partial-mergeable, so buckets of a busy symbol combine map-side.  ``more`` names
    further aggregates.
    """
    return (prints.groupBy(*by, bucket.alias(name))
            .agg(F.min(F.struct("ts", "print_id", "price"))["price"].alias("open"),
                 F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max(F.struct("ts", "print_id", "price"))["price"].alias("close"),
                 F.sum("qty").alias("volume"),
                 F.sum(F.col("price") * F.col("qty")).alias("notional"),
                 F.count(F.lit(1)).alias("trades"), *[column.alias(n) for n, column in more.items()]))


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket of ``ts``, aligned to the epoch."""
    micros = F.unix_micros(ts)
    size = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def longer_bars(bars: DataFrame, seconds: int) -> DataFrame:
    """Prices of ``seconds``-long bars per symbol from those of bars whose length divides it."""
    start = F.col("bar_start")
    return (bars.groupBy("symbol", epoch_bucket(start, seconds).alias("_start"))
            .agg(F.min_by("open", start).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", start).alias("close"))
            .withColumnRenamed("_start", "bar_start"))


def minute_bars(prints: DataFrame) -> DataFrame:
    return to_bars(prints, F.date_trunc("minute", "ts"))


def hourly_bars(prints: DataFrame) -> DataFrame:
    return to_bars(prints, F.date_trunc("hour", "ts"))


def daily_bars(prints: DataFrame) -> DataFrame:
    """Daily bars with VWAP and the number of venues traded on."""
    day = F.to_date("ts").alias("day")
    return (prints.groupBy("symbol", day)
            .agg(F.min(F.struct("ts", "print_id", "price"))["price"].alias("open"),
                 F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max(F.struct("ts", "print_id", "price"))["price"].alias("close"),
                 F.sum("qty").alias("volume"),
                 F.sum(F.col("price") * F.col("qty")).alias("notional"),
                 F.count(F.lit(1)).alias("trades"),
                 F.count_distinct("venue").alias("venues"))
            .withColumn("vwap", F.try_divide(F.col("notional"), F.col("volume")))
            .select("symbol", "day", "open", "high", "low", "close", "volume", "notional",
                    "vwap", "trades", "venues"))


def price_outliers(prints: DataFrame, factor: float = 1.5, min_prints: int = 3) -> DataFrame:
    """Prints far from the median price of their symbol and minute.

    The exact median needs the minute's prices in order; a minute is bounded
    by the trading rate of one instrument, and ``median`` is evaluated as a
    grouped aggregate over ``(symbol, minute)`` rather than over the whole
    symbol.
    """
    minute = F.date_trunc("minute", "ts").alias("_minute")
    medians = (prints.groupBy("symbol", minute)
               .agg(F.median("price").alias("median"), F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") >= min_prints))
    return (prints.withColumn("_minute", F.date_trunc("minute", "ts"))
            .join(medians, ["symbol", "_minute"])
            .where((F.col("price") > factor * F.col("median"))
                   | (F.col("price") < F.col("median") / factor))
            .select("print_id", "symbol", "ts", "price", "median",
                    (F.col("price") / F.col("median")).alias("ratio")))


def sessions(prints: DataFrame, gap_seconds: int = 300,
             chunk_seconds: int = 3600) -> DataFrame:
    """Activity sessions per symbol: runs of prints with no pause over
    ``gap_seconds``; prints with equal ``ts`` share a session.

    The series is reduced to distinct timestamps first (with their print
    count and volume), the pause before each is taken with a chunked
    previous-row lookup, and session numbers are a chunked running count of
    session starts, so no symbol is sorted in one task.
    """
    per_ts = (prints.groupBy("symbol", "ts")
              .agg(F.count(F.lit(1)).alias("_n"), F.sum("qty").alias("_q")))
    prev = series.previous(per_ts, ["symbol"], ["ts"], {"_prev": F.col("ts")}, chunk_seconds)
    starts = prev.withColumn(
        "_start", (F.col("_prev").isNull()
                   | (seconds_between(F.col("ts"), F.col("_prev")) > gap_seconds)).cast("long"))
    numbered = series.running(starts, ["symbol"], ["ts"], {"_session": ("sum", F.col("_start"))},
                              chunk_seconds)
    return (numbered.groupBy("symbol", "_session")
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("last_print"),
                 F.sum("_n").alias("prints"), F.sum("_q").alias("volume"))
            .drop("_session"))
