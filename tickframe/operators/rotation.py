"""Hold the instruments that rose most, and choose anew every day.

All steps work on one row per symbol and day, so a symbol's whole history is a few
thousand rows and plain windows over it are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEK = 7


def rotate(prices: DataFrame, account: str, hold: int = 3, initial: float = 100_000.0) -> DataFrame:
    """``held`` and ``balance`` per account and day, from the first to the last day on
    which any of its symbols has a price.

    ``prices`` has one ``price`` per symbol and day of trading; days between keep the
    latest.  From each day to the next an account holds, in equal parts, the ``hold``
    symbols whose price rose most over the seven days up to the day before, the best
    first; equal ones go by symbol.  Without any the balance stays.
    """
    spans = prices.groupBy(account).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    by_day = Window.partitionBy("symbol").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), "last")
    daily = prices.join(spans, account).withColumn("until", until).select(
        account, "symbol", "price", F.explode(F.sequence("day", "until")).alias("day"))
    now, after = F.lead("price", 1).over(by_day), F.lead("price", 2).over(by_day)
    scored = daily.select(account, "symbol", F.date_add("day", 1).alias("day"), (F.col("price") / F.lag("price", WEEK).over(by_day)).alias("rise"),
                          (after / now).alias("gain")).where("rise is not null")
    place = F.row_number().over(Window.partitionBy(account, "day").orderBy(F.desc("rise"), "symbol"))
    chosen = scored.withColumn("place", place).where(F.col("place") <= hold).groupBy(account, "day").agg(
        F.sort_array(F.collect_list(F.struct("place", "symbol")))["symbol"].alias("held"), F.avg("gain").alias("gain"))
    days = spans.select(account, F.explode(F.sequence("first", "last")).alias("day")).join(chosen, [account, "day"], "left")
    before = Window.partitionBy(account).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    grown = F.coalesce(F.sum(F.log("gain")).over(before), F.lit(0.0))
    return days.select(account, "day", F.coalesce("held", F.array().cast("array<string>")).alias("held"), (initial * F.exp(grown)).alias("balance"))
