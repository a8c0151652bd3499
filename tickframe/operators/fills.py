"""The prices that orders would have got from the trades that followed them.

An order takes whole prints from its start on until its size is reached.  Where it
ends is found in the running quantity of its symbol: hours are summed first, and only
the prints of the hour in which an order starts and of that in which it ends are
looked at one by one.  Quantities and values are added up as decimals, so sums don't
depend on the order of rows and their differences are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import series
from tickframe.session import materialize

KEY = ["symbol", "trade_id", "action"]
EXACT = "decimal(26,12)"
#: An order that misses less than this is full.
ENOUGH = "0.000000001"


def _exact(x: Column) -> Column:
    return x.cast(EXACT)


def fill_orders(orders: DataFrame, prints: DataFrame, size: float = 10.0) -> DataFrame:
    """One row per order: ``filled``, ``avg_price``, ``filled_at`` (the time of the last
    print used) and ``price_ratio``, the average against the order's own price.

    Prints count from the order's ``bar_start`` on, for a STOP from the first print in
    that hour at or below ``stop_price``.  One print can serve several orders.  Less
    than ``size`` is filled only where the symbol's prints run out.

    ``prints`` are read only until this returns.  They are joined and added up by symbol
    and hour, so prints that are already partitioned that way aren't shuffled again.
    """
    hour = F.date_trunc("hour", "ts").alias("hour")
    tape = prints.select("symbol", hour, "ts", "print_id", F.col("price").alias("paid"), _exact(F.col("qty")).alias("qty"),
                         _exact(F.col("price") * F.col("qty")).alias("value"))
    wanted = F.lit(size).cast(EXACT)
    enough = wanted - F.lit(ENOUGH).cast(EXACT)
    orders = materialize(orders.select(*KEY, F.col("bar_start").alias("hour"), "price", "stop_price"))

    # The prints of an order's own hour, from its start until it is full.
    so_far = Window.partitionBy(*KEY, "hour").orderBy("ts", "print_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = (F.col("action") != "STOP") | (F.col("paid") <= F.col("stop_price"))
    own = materialize(orders.join(tape, ["symbol", "hour"])
                      .withColumn("_started", F.max(starts).over(so_far)).where("_started")
                      .withColumn("_run", F.sum("qty").over(so_far)).where(F.col("_run") - F.col("qty") <= enough)
                      .drop("_started", "_run", "stop_price"))

    hours = materialize(tape.groupBy("symbol", "hour").agg(F.sum("qty").alias("_q"), F.sum("value").alias("_v")))
    total = materialize(series.running(hours, ["symbol"], ["hour"], {"sum_q": ("sum", F.col("_q")), "sum_v": ("sum", F.col("_v"))}, 366 * series.DAY)
                        .select("symbol", "hour", _exact(F.col("sum_q")).alias("sum_q"), _exact(F.col("sum_v")).alias("sum_v"),
                                _exact(F.col("sum_q") - F.col("_q")).alias("before_q"), _exact(F.col("sum_v") - F.col("_v")).alias("before_v")))
    short = (own.groupBy(*KEY, "hour", "price").agg(_exact(F.sum("qty")).alias("got_q"), _exact(F.sum("value")).alias("got_v"))
             .where(F.col("got_q") < enough).join(total.select("symbol", "hour", "sum_q", "sum_v"), ["symbol", "hour"]))
    # A symbol has one row for each hour of its history here, and one for each order
    # that its own hour doesn't fill.
    end = F.struct("hour", "before_q", "before_v")
    marks = total.select("symbol", F.col("sum_q").alias("reached"), F.lit(1).alias("is_hour"), end.alias("end")).unionByName(
        short.select("symbol", _exact(F.col("sum_q") + enough - F.col("got_q")).alias("reached"), F.lit(0).alias("is_hour"),
                     F.struct(*short.columns).alias("order")), allowMissingColumns=True)
    down = Window.partitionBy("symbol").orderBy(F.desc("reached"), F.desc("is_hour"))
    nearest = F.last("end", ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    newest = total.groupBy("symbol").agg(F.max(end).alias("newest"))
    found = (marks.select("order", nearest.alias("end")).where("order is not null").select("order.*", "end").join(newest, "symbol")
             .withColumn("end", F.coalesce("end", "newest")).where(F.col("end.hour") > F.col("hour")))
    later = materialize(found.select(*KEY, "price", F.col("end.hour").alias("hour"),
                                     _exact(F.col("got_q") + F.col("end.before_q") - F.col("sum_q")).alias("had_q"),
                                     _exact(F.col("got_v") + F.col("end.before_v") - F.col("sum_v")).alias("had_v")))

    none = F.lit(0).cast(EXACT)
    used = materialize(own.join(later, KEY, "left_anti").withColumns({"had_q": none, "had_v": none})
                       .unionByName(later.join(tape, ["symbol", "hour"])))
    run = series.running(used, KEY, ["ts", "print_id"], {"run": ("sum", F.col("qty"))}, 60)
    left = wanted - F.col("had_q") - (F.col("run") - F.col("qty"))
    take = F.least(F.col("qty"), left).cast("double")
    sums = run.where(left >= F.lit(ENOUGH).cast(EXACT)).groupBy(*KEY, "price", "had_q", "had_v").agg(
        F.sum(take).alias("_q"), F.sum(take * F.col("paid")).alias("_v"), F.max("ts").alias("filled_at"))
    filled, value = F.col("had_q").cast("double") + F.col("_q"), F.col("had_v").cast("double") + F.col("_v")
    return sums.select(*KEY, "price", filled.alias("filled"), (value / filled).alias("avg_price"), "filled_at",
                       (value / filled / F.col("price")).alias("price_ratio"))
