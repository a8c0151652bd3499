"""Market-structure reports over clean trade prints and bars.

All of these are grouped aggregations whose partial aggregates combine
map-side; the few window functions run over already-aggregated rows whose
partitions are bounded by the number of venues or instruments, never by the
number of prints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def volume_profile(prints: DataFrame, instruments: DataFrame, ticks_per_level: int = 100
                   ) -> DataFrame:
    """Traded volume by price level per symbol and day; a level spans
    ``ticks_per_level`` price ticks of the instrument."""
    ref = instruments.select("symbol", "tick_size").where(F.col("symbol").isNotNull())
    n = F.round(F.col("price") / F.col("tick_size")).cast("long")
    level = F.floor(n / F.lit(ticks_per_level)).cast("long")
    joined = prints.join(ref, "symbol")
    return (joined.groupBy("symbol", F.to_date("ts").alias("day"), level.alias("level"))
            .agg(F.first("tick_size").alias("_tick"), F.sum("qty").alias("volume"),
                 F.count(F.lit(1)).alias("prints"))
            .select("symbol", "day", "level",
                    (F.col("level") * ticks_per_level * F.col("_tick")).alias("level_low"),
                    "volume", "prints"))


def venue_share(prints: DataFrame) -> DataFrame:
    """Each venue's share of a symbol's daily traded quantity."""
    per_venue = (prints.groupBy("symbol", F.to_date("ts").alias("day"), "venue")
                 .agg(F.sum("qty").alias("volume")))
    day_total = F.sum("volume").over(Window.partitionBy("symbol", "day"))
    return per_venue.withColumn("share", F.col("volume") / day_total)


def price_dispersion(prints: DataFrame, min_venues: int = 2) -> DataFrame:
    """Per symbol and minute traded on several venues: price range across them."""
    return (prints.groupBy("symbol", F.date_trunc("minute", "ts").alias("bar_start"))
            .agg(F.count_distinct("venue").alias("venues"), F.count(F.lit(1)).alias("prints"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"))
            .where(F.col("venues") >= min_venues)
            .withColumn("rel_spread",
                        (F.col("max_price") - F.col("min_price")) / F.col("min_price")))


def buy_sell_imbalance(prints: DataFrame) -> DataFrame:
    """Hourly buyer- versus seller-initiated quantity per symbol."""
    side = F.col("side")
    buy = F.sum(F.when(side == "B", F.col("qty")).otherwise(0.0)).alias("buy_qty")
    sell = F.sum(F.when(side == "S", F.col("qty")).otherwise(0.0)).alias("sell_qty")
    unknown = F.sum(F.when(side.isNull() | ~side.isin("B", "S"), F.col("qty"))
                    .otherwise(0.0)).alias("unknown_qty")
    out = prints.groupBy("symbol", F.date_trunc("hour", "ts").alias("bar_start")).agg(
        buy, sell, unknown)
    total = F.col("buy_qty") + F.col("sell_qty")
    return out.withColumn("imbalance", F.when(total != 0, (F.col("buy_qty") - F.col("sell_qty"))
                                              / total))


def rollup_notional(prints: DataFrame, instruments: DataFrame) -> DataFrame:
    """Notional and print count by asset class, symbol and day, with subtotals
    per symbol and per asset class and a grand total (``level`` 0 to 3)."""
    ref = instruments.select("symbol", "asset_class").where(F.col("symbol").isNotNull())
    joined = prints.join(ref, "symbol").withColumn("day", F.to_date("ts"))
    rolled = (joined.rollup("asset_class", "symbol", "day")
              .agg(F.sum(F.col("price") * F.col("qty")).alias("notional"),
                   F.count(F.lit(1)).alias("prints"), F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return rolled.select(level.cast("int").alias("level"), "asset_class", "symbol", "day",
                         "notional", "prints")


def intraday_profile(bars: DataFrame) -> DataFrame:
    """Average traded quantity by minute of the UTC day per symbol, over the
    symbol's trading days; ``share`` is the minute's part of all its volume."""
    mod = (F.hour("bar_start") * 60 + F.minute("bar_start")).cast("int").alias("minute_of_day")
    per_minute = bars.groupBy("symbol", mod).agg(F.count(F.lit(1)).alias("bars"),
                                                 F.sum("volume").alias("_vol"))
    per_symbol = bars.groupBy("symbol").agg(
        F.count_distinct(F.to_date("bar_start")).alias("_days"),
        F.sum("volume").alias("_total"))
    return (per_minute.join(per_symbol, "symbol")
            .select("symbol", "minute_of_day", "bars",
                    (F.col("_vol") / F.col("_days")).alias("avg_volume"),
                    F.try_divide(F.col("_vol"), F.col("_total")).alias("share")))


def size_quantiles(prints: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile trade size per symbol.

    ``percentile_approx`` keeps a mergeable sketch per group, with rank error
    at most ``1 / accuracy`` of the group's count.
    """
    q = F.percentile_approx("qty", [0.5, 0.9, 0.99], accuracy)
    return (prints.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("symbol", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def distinct_price_levels(prints: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Estimated distinct traded prices per symbol and day (HyperLogLog).

    A sketch grows with the prices it has seen, up to ``2 ** lg_registers``
    registers, where its standard error is about 0.8 %.
    """
    price = F.when(F.col("price").isNotNull(), F.xxhash64(F.col("price") + F.lit(0.0)))
    return (prints.groupBy("symbol", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("prints"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(price, lg_registers))
                 .cast("double").alias("distinct_prices_est")))


def top_movers(daily: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` symbols with the largest absolute open-to-close move per day.

    A day's partition holds one row per symbol traded that day, so it is
    bounded by the number of instruments.
    """
    ret = F.col("close") / F.col("open") - 1
    w = Window.partitionBy("day").orderBy(F.abs(F.col("ret")).desc(), F.col("symbol"))
    return (daily.select("day", "symbol", ret.alias("ret"))
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("day", "rank", "symbol", "ret"))


def instrument_activity(instruments: DataFrame, prints: DataFrame, bars: DataFrame
                        ) -> DataFrame:
    """One line per listed instrument: prints, notional and bar coverage.

    Both fact tables are aggregated per symbol first, so the joins see one row
    per symbol on each side.
    """
    p = prints.groupBy("symbol").agg(F.count(F.lit(1)).alias("prints"),
                                     F.sum(F.col("price") * F.col("qty")).alias("notional"),
                                     F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    b = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"),
                                   F.min("bar_start").alias("first_bar"),
                                   F.max("bar_start").alias("last_bar"))
    ref = instruments.select("instrument_id", "symbol", "asset_class")
    return (ref.join(p, "symbol", "left").join(b, "symbol", "left")
            .select("instrument_id", "symbol", "asset_class",
                    F.coalesce("prints", F.lit(0)).cast("long").alias("prints"),
                    F.coalesce("notional", F.lit(0.0)).alias("notional"),
                    "first_ts", "last_ts",
                    F.coalesce("bars", F.lit(0)).cast("long").alias("bars"),
                    "first_bar", "last_bar"))
