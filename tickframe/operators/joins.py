"""Joins between the print stream and the vendor bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions import series


def asof_bar_close(prints: DataFrame, bars: DataFrame, bar_seconds: int = 60,
                   chunk_seconds: int = 3600) -> DataFrame:
    """Attach to each print the last bar of its symbol completed before it.

    A bar becomes known at ``bar_start + bar_seconds``.  Bars and prints are
    merged into one time-ordered series per symbol (a bar sorts before a
    print at the same instant) and each print takes the latest bar seen so
    far, via a chunked running "last non-null"; no symbol's series is sorted
    in one task and no range join is needed.
    """
    done = F.col("bar_start") + F.make_interval(secs=F.lit(bar_seconds))
    b = bars.select("symbol", done.alias("_t"), F.lit(0).alias("_kind"),
                    F.lit(None).cast("long").alias("print_id"),
                    F.lit(None).cast("timestamp").alias("ts"),
                    F.lit(None).cast("double").alias("price"),
                    F.struct("bar_start", F.col("close").alias("bar_close")).alias("_bar"))
    p = prints.select("symbol", F.col("ts").alias("_t"), F.lit(1).alias("_kind"), "print_id",
                      "ts", "price", F.lit(None).cast("struct<bar_start:timestamp,"
                                                      "bar_close:double>").alias("_bar"))
    merged = b.unionByName(p)
    carried = series.running(merged, ["symbol"], ["_t", "_kind", "print_id"],
                             {"_asof": ("last", F.col("_bar"))}, chunk_seconds)
    return (carried.where(F.col("_kind") == 1)
            .select("print_id", "symbol", "ts", "price",
                    F.col("_asof.bar_start").alias("bar_start"),
                    F.col("_asof.bar_close").alias("bar_close"),
                    (F.try_divide("price", "_asof.bar_close") - 1).alias("deviation")))


def reconcile(vendor: DataFrame, built: DataFrame) -> DataFrame:
    """Full outer comparison of vendor minute bars and print-built minute bars."""
    v = vendor.select("symbol", "bar_start", F.col("close").alias("vendor_close"),
                      F.col("volume").alias("vendor_volume"), F.lit(True).alias("in_vendor"))
    p = built.select("symbol", "bar_start", F.col("close").alias("print_close"),
                     F.col("volume").alias("print_volume"), F.lit(True).alias("in_prints"))
    j = v.join(p, ["symbol", "bar_start"], "full_outer")
    return j.select("symbol", "bar_start",
                    F.coalesce("in_vendor", F.lit(False)).alias("in_vendor"),
                    F.coalesce("in_prints", F.lit(False)).alias("in_prints"),
                    "vendor_close", "print_close", "vendor_volume", "print_volume",
                    (F.try_divide("print_close", "vendor_close") - 1).alias("close_diff"))
