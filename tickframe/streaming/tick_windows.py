"""Windowed indicators per export file while many files arrive as a stream.

No watermark decides when a window is done: every batch adds its ticks to the
windows they fall in, however late they come and however far ahead other lines are
dated.  After each batch the table therefore equals the batch job over all lines so far,
and when a feed ends, no window is left open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import ticks as T
from tickframe.sources import snapshots
from tickframe.streaming import TICK_LINE_SCHEMA, _kept_batch, _parquet_stream, _run, _trigger

PART = "windows"
KEY = ["symbol", "window_start"]


def window_sums(lines: DataFrame, size: int = 360, slide: int = 60) -> DataFrame:
    """What a batch of lines adds to each file's windows; ``symbol`` is the path."""
    t = F.col("timestamp")
    starts = F.sequence(t - F.pmod(t, F.lit(slide)) - (size - slide), t - F.pmod(t, F.lit(slide)), F.lit(slide))
    return T.parse_ticks(lines).select(F.col("path").alias("symbol"), F.explode(starts).alias("window_start"), "timestamp", "close").groupBy(*KEY).agg(
        F.max("timestamp").alias("latest"), F.count(F.lit(1)).alias("ticks"), F.sum("close").alias("total"))


def run_tick_windows(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_trigger: int = 1,
                     available_now: bool = True, interval: str = "1 minute") -> None:
    """Keep the windows of every file up to date in a keyed table.

    A batch rewrites only the days of its windows and is committed once, also when a
    restart repeats it.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if snapshots.is_applied(session, table, checkpoint, batch_id):
            return
        base = snapshots.newest(session, table)
        sums = window_sums(batch).withColumn("_part", snapshots.any_day(F.floor(F.col("window_start") / 86_400)))
        days = snapshots.touched_days(sums, "_part")
        stored = snapshots.read(session, table, PART, days)
        if stored is not None:
            sums = sums.unionByName(stored.select(sums.columns))
        merged = sums.groupBy(*KEY, "_part").agg(F.max("latest").alias("latest"), F.sum("ticks").alias("ticks"), F.sum("total").alias("total"))
        snapshots.commit(session, table, base, days, [(PART, "_part", merged)] if days else [], checkpoint, batch_id)

    lines = _parquet_stream(spark, source, TICK_LINE_SCHEMA, files_per_trigger)
    writer = lines.writeStream.foreachBatch(_kept_batch(merge)).option("checkpointLocation", checkpoint)
    _run(_trigger(writer, available_now, interval), available_now)


def read_tick_windows(spark: SparkSession, table: str) -> DataFrame:
    """One row per file and window: latest time, tick count and mean close."""
    return snapshots.read(spark, table, PART).select(
        F.col("symbol").alias("path"), "window_start", F.greatest("latest", F.lit(0)).alias("timestamp"), F.col("ticks").cast("int").alias("period"),
        (F.col("total") / F.col("ticks")).alias("sma"))
