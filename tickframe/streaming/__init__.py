"""Structured Streaming jobs.

Every job reads a file source (text or Parquet) incrementally, keeps its
progress in a checkpoint folder, and can be stopped and restarted at any
micro-batch: the built-in file sink and the snapshot tables written from
``foreachBatch`` are both exactly-once under replay.  ``run_*`` functions
process what is available (``availableNow`` trigger) and return; a
long-running deployment passes a processing-time trigger instead.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickframe.operators import bars as B
from tickframe.operators import prints as P
from tickframe.operators import ticks as TK
from tickframe.operators import windows as W
from tickframe.plans import bar_store
from tickframe.sources import snapshots

TICK_LINE_SCHEMA = "path STRING, line_no BIGINT, value STRING"
BAR_SCHEMA = ("symbol STRING, bar_start TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, "
              "close DOUBLE, volume DOUBLE, trades INT, revision INT, received_at TIMESTAMP")
PRINT_SCHEMA = ("print_id BIGINT, symbol STRING, venue STRING, ts TIMESTAMP, "
                "received_at TIMESTAMP, price DOUBLE, qty DOUBLE, side STRING, "
                "conditions ARRAY<STRING>")


#: Keeps the state of a stream on disk instead of in the executors' memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep the state of streams on disk, without counting its rows: the count would cost
    one more read for every row written."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def _kept_batch(work: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``work`` on a micro-batch that is computed once for all its actions."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            work(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def _trigger(writer: DataStreamWriter, available_now: bool, interval: str) -> DataStreamWriter:
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)


def _run(writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _parquet_stream(spark: SparkSession, source: str, schema: str,
                    files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source))


# --- the windowed indicator job on a stream of tick lines -----------------

#: Ticks dated later than this after their arrival aren't of the present feed.
AHEAD = "1 day"


def stream_ticks(lines: DataFrame) -> DataFrame:
    """The readable ticks of a stream of lines with their ``event_time``, and
    whether they are ``ahead``: dated long after they arrived.

    The tick rules accept timestamps in milliseconds as seconds, which lie
    thousands of years ahead.
    """
    ticks = TK.parse_ticks(lines).withColumn("event_time", F.timestamp_seconds("timestamp"))
    return ticks.withColumn("ahead", F.col("event_time") > F.current_timestamp() + F.expr(f"INTERVAL {AHEAD}"))


def enrich_stream(lines: DataFrame, watermark: str = "1 hour") -> DataFrame:
    """Window results of a stream of text lines, emitted once a window closes.

    The same parse and sliding windows as the batch job (6 minutes, 1-minute
    slide, latest time never below 0, tick count, mean close), grouped on
    event time with a watermark, so a window is appended once the watermark
    passes its end and its state is then dropped.  Ticks later than the
    watermark are ignored.  Ticks dated far ahead are left out, because one of
    them would close all windows of the present.
    """
    ticks = stream_ticks(lines).where(~F.col("ahead"))
    win = F.window("event_time", "6 minutes", "1 minute")
    agg = (ticks.withWatermark("event_time", watermark).groupBy(win.alias("w"))
           .agg(F.max("timestamp").alias("_latest"), F.count(F.lit(1)).alias("_n"),
                F.avg("close").alias("sma")))
    return agg.select(F.unix_seconds(F.col("w.start")).alias("window_start"),
                      F.greatest(F.col("_latest"), F.lit(0)).alias("timestamp"),
                      F.col("_n").cast("int").alias("period"), "sma",
                      W.result_line(F.greatest(F.col("_latest"), F.lit(0)),
                                    F.col("_n").cast("int"), F.col("sma")).alias("line"))


def run_enrich_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      watermark: str = "1 hour", files_per_trigger: int = 1,
                      available_now: bool = True, interval: str = "1 minute") -> int:
    """Text files under ``source`` to window rows appended to a Parquet sink.

    Ticks dated far ahead go to the table ``<sink>-ahead``.  Returns how many
    window entries were dropped because their ticks came after the watermark; a
    continuous run returns 0 at once.
    """
    def lines() -> DataFrame:
        return spark.readStream.format("text").option("maxFilesPerTrigger", files_per_trigger).load(source)

    late = 0
    for name, out in (("windows", enrich_stream(lines(), watermark)),
                      ("ahead", stream_ticks(lines()).where("ahead").drop("ahead", "event_time"))):
        folders = {"path": sink, "checkpointLocation": checkpoint} if name == "windows" else {
            "path": f"{sink}-ahead", "checkpointLocation": f"{checkpoint}-ahead"}
        query = _run(_trigger(out.writeStream.outputMode("append").format("parquet").options(**folders),
                              available_now, interval), available_now)
        late += sum(state["numRowsDroppedByWatermark"] for progress in query.recentProgress
                    for state in progress["stateOperators"]) if available_now else 0
    return late


# --- tick lines to the tick table and the quarantine ----------------------

def run_tick_ingest(spark: SparkSession, source: str, ticks_sink: str, quarantine_sink: str,
                    checkpoint: str, files_per_trigger: int = 1, available_now: bool = True,
                    interval: str = "1 minute") -> None:
    """Parse a stream of tick-line rows into two exactly-once file sinks.

    There is no windowing, so nothing is late.  The two sinks are separate
    queries over the same source, each with its own checkpoint; a restart
    resumes each from its last committed batch.
    """
    for name, sink, kept in (("ticks", ticks_sink, True), ("quarantine", quarantine_sink, False)):
        routed = TK.split_lines(_parquet_stream(spark, source, TICK_LINE_SCHEMA,
                                                files_per_trigger), volume=True)
        if kept:
            out = routed.where(F.col("kept")).select(
                "path", "line_no", TK.instrument_of_path(F.col("path")).alias("instrument"),
                "timestamp", "open", "high", "low", "close", "volume")
            writer = out.writeStream.partitionBy("instrument")
        else:
            writer = routed.where(~F.col("kept")).select("path", "line_no", "value").writeStream
        writer = (writer.outputMode("append").format("parquet").option("path", sink)
                  .option("checkpointLocation", f"{checkpoint}/{name}"))
        _run(_trigger(writer, available_now, interval), available_now)


# --- the vendor bar feed kept as a keyed table ------------------------------

def run_bar_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                   files_per_trigger: int = 1, available_now: bool = True,
                   interval: str = "1 minute") -> None:
    """Merge each micro-batch of the bar feed into the keyed bar table.

    Every batch commits a version of the table, rewriting only the days its
    rows fall on (see :mod:`tickframe.plans.bar_store`).  The stream is known to
    the table by its checkpoint folder; after a restart a replayed batch is
    found applied and skipped, so nothing is lost or doubled.
    Late rows are never dropped: a correction arriving hours later simply
    wins in the merge.
    """
    bars = _parquet_stream(spark, source, BAR_SCHEMA, files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        bar_store.merge_bars(batch.sparkSession, batch, table, checkpoint, batch_id)

    writer = bars.writeStream.foreachBatch(_kept_batch(merge)).option("checkpointLocation", checkpoint)
    _run(_trigger(writer, available_now, interval), available_now)


def read_bar_table(spark: SparkSession, table: str, part: str = "current") -> DataFrame:
    return bar_store.read_part(spark, table, part).select(*B.BAR_COLUMNS)


# --- per-instrument sliding windows over the corrected bar feed -------------

WINDOW_PART = "windows"
WINDOW_COLUMNS = ["symbol", "window_start", "timestamp", "period", "sma"]


def _affected_windows(changed: DataFrame) -> DataFrame:
    k = F.explode(F.sequence(F.lit(0), F.lit(5))).alias("_k")
    return (changed.select("symbol", "bar_start", k)
            .select("symbol", (F.col("bar_start") - F.make_interval(mins=F.col("_k")))
                    .alias("window_start")).distinct())


def run_instrument_sma_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                              files_per_trigger: int = 1, available_now: bool = True,
                              interval: str = "1 minute") -> None:
    """Keep per-symbol 6-minute sliding-window SMAs current as bars and
    corrections arrive.

    Each micro-batch merges its rows into the bar table, then recomputes only
    the windows that contain a bar of the batch from the merged clean bars and
    commits the next version of the window table: the previous one minus those windows, plus their recomputed rows.  A correction
    therefore replaces the old version in all six windows it falls in, a bar
    that became invalid leaves them, and replayed batches are skipped.  Only
    the days holding affected windows are rewritten.
    """
    bars = _parquet_stream(spark, source, BAR_SCHEMA, files_per_trigger)
    bar_table, win_table = f"{table}/bars", f"{table}/windows"

    def update(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        if snapshots.is_applied(s, win_table, checkpoint, batch_id):
            return
        bar_store.merge_bars(s, batch, bar_table, checkpoint, batch_id)
        base = snapshots.newest(s, win_table)
        affected = _affected_windows(batch)
        days = snapshots.touched_days(affected, "window_start")
        if not days:
            snapshots.commit(s, win_table, base, [], [], checkpoint, batch_id)
            return
        # A window starting late on a day reaches into the next one.
        bar_days = sorted(set(days) | {d + datetime.timedelta(days=1) for d in days})
        clean = bar_store.read_part(s, bar_table, "clean", bar_days)
        lo = F.col("window_start")
        touched = (affected.select("symbol", F.explode(F.sequence(
            lo, lo + F.expr("INTERVAL 5 MINUTES"), F.expr("INTERVAL 1 MINUTE"))).alias("bar_start"))
            .distinct())
        fresh = (instrument_windows(clean.join(touched, ["symbol", "bar_start"], "left_semi"))
                 .join(affected, ["symbol", "window_start"], "left_semi")
                 if clean is not None else None)
        previous = snapshots.read(s, win_table, WINDOW_PART, days)
        kept = None if previous is None else previous.select(*WINDOW_COLUMNS).join(
            affected, ["symbol", "window_start"], "left_anti")
        parts = [p for p in (kept, fresh) if p is not None]
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]) if parts else \
            affected.select("symbol", "window_start").where(F.lit(False))
        snapshots.commit(s, win_table, base, days, [(WINDOW_PART, "window_start", rows)],
                         checkpoint, batch_id)

    writer = bars.writeStream.foreachBatch(_kept_batch(update)).option("checkpointLocation", checkpoint)
    _run(_trigger(writer, available_now, interval), available_now)


def instrument_windows(clean: DataFrame) -> DataFrame:
    c = clean.withColumn("_t", F.unix_seconds("bar_start"))
    out = W.window_indicators(c, {"sma": W.sma()}, time_col="_t", by=("symbol",), panes=False)
    return out.select("symbol", F.timestamp_seconds("window_start").alias("window_start"),
                      F.timestamp_seconds("timestamp").alias("timestamp"), "period", "sma")


def read_window_table(spark: SparkSession, table: str) -> DataFrame:
    return snapshots.read(spark, f"{table}/windows", WINDOW_PART).select(*WINDOW_COLUMNS)


# --- minute bars from a stream of trade prints -----------------------------

PRINT_BAR_PART = "bars"


def _partials(prints: DataFrame) -> DataFrame:
    """One row per symbol and minute.  De-duplication has spread a minute's prints over
    all tasks, so they are brought together before they are added up."""
    return (prints.withColumn("bar_start", F.date_trunc("minute", "ts")).repartition("symbol", "bar_start")
            .groupBy("symbol", "bar_start")
            .agg(F.min(F.struct("ts", "print_id", "price")).alias("_open"),
                 F.max(F.struct("ts", "print_id", "price")).alias("_close"),
                 F.max("price").alias("high"), F.min("price").alias("low"),
                 F.sum("qty").alias("volume"),
                 F.sum(F.col("price") * F.col("qty")).alias("notional"),
                 F.count(F.lit(1)).alias("trades")))


def _combine(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("symbol", "bar_start")
            .agg(F.min("_open").alias("_open"), F.max("_close").alias("_close"),
                 F.max("high").alias("high"), F.min("low").alias("low"),
                 F.sum("volume").alias("volume"), F.sum("notional").alias("notional"),
                 F.sum("trades").alias("trades")))


def run_print_bars(spark: SparkSession, source: str, table: str, checkpoint: str,
                   files_per_trigger: int = 1, available_now: bool = True,
                   interval: str = "1 minute") -> None:
    """One-minute OHLCV bars from a stream of trade prints.

    Re-delivered prints are dropped by ``print_id`` with Spark's streaming
    deduplication, whose seen-id state lives on disk and in the checkpoint; prints
    failing the usability rule are dropped.  Each micro-batch's bar partials
    (open and close as (ts, print_id, price) structs, extremes, sums and
    counts) are merged with the stored bars of the same minutes and committed
    as the next version of the bar table; however late a print, its minute is
    simply merged again.  Only the days of the batch's minutes are rewritten.
    Only what bars need of a print is read, and of a batch only the partials are kept.
    """
    keep_state_on_disk(spark)
    prints = _parquet_stream(spark, source, PRINT_SCHEMA, files_per_trigger).select("print_id", "symbol", "ts", "price", "qty")
    usable = prints.dropDuplicates(["print_id"]).where(P.is_usable())

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        base = snapshots.newest(s, table)
        known = snapshots.manifest(s, table, base)
        if snapshots.is_applied(s, table, checkpoint, batch_id, known):
            return
        new = parts = _partials(batch).persist()
        try:
            days = snapshots.touched_days(parts, "bar_start")
            previous = snapshots.read(s, table, PRINT_BAR_PART, days, known)
            if previous is not None:  # partitioned as the partials are, so only stored bars move
                parts = parts.unionByName(previous.select(*parts.columns).repartition("symbol", "bar_start"))
            snapshots.commit(s, table, base, days,
                             [(PRINT_BAR_PART, "bar_start", _combine(parts))], checkpoint, batch_id, known)
        finally:
            new.unpersist()

    writer = usable.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    _run(_trigger(writer, available_now, interval), available_now)


def read_print_bars(spark: SparkSession, table: str) -> DataFrame:
    bars = snapshots.read(spark, table, PRINT_BAR_PART)
    return bars.select("symbol", "bar_start", F.col("_open.price").alias("open"), "high", "low",
                       F.col("_close.price").alias("close"), "volume", "notional", "trades")
