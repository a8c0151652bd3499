"""Jobs re-run without duplicating, and streams converge to the batch result
across a stop and a restart."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.frames import assert_frames_match
from tickframe import streaming
from tickframe.plans import bar_store, bars, jobs, prints, ticks
from tickframe.sources import snapshots
from tickframe.sources.tables import read_table

ROOT = "sf0.01"


def _root():
    return os.path.join(data_dir(), ROOT)


def test_tick_ingest_takes_new_lines_and_each_line_once(spark, tmp_path):
    lines = read_table(spark, _root(), "tick_lines")
    out = str(tmp_path / "ingest")
    part = lines.where("line_no % 3 = 0")
    first = jobs.tick_ingest(spark, part, out).count()
    assert first + spark.read.parquet(f"{out}/quarantine").count() == part.count()
    for _ in range(2):
        loaded = jobs.tick_ingest(spark, lines, out)
        keys = loaded.select("path", "line_no").unionByName(
            spark.read.parquet(f"{out}/quarantine").select("path", "line_no"))
        assert loaded.count() == ticks.tick_parse(spark, _root()).count()
        assert keys.count() == keys.distinct().count() == lines.count()


def test_outputs_are_never_old_ones(spark, tmp_path):
    out = str(tmp_path / "export")
    jobs.tick_export_job(spark, _root(), out)
    with pytest.raises(Exception, match="(?i)exist"):
        jobs.tick_export_job(spark, _root(), out)


def test_batch_and_stream_merges_share_a_table(spark, tmp_path):
    feed, folder = read_table(spark, _root(), "bars_1m"), str(tmp_path)
    parts = [feed.where(F.pmod(F.xxhash64("symbol", "bar_start", "revision"), F.lit(3)) == i) for i in range(3)]
    table = f"{folder}/table"
    bar_store.merge_bars(spark, parts[0], table)
    for i in (1, 2):
        parts[i].write.parquet(f"{folder}/source{i}")
        streaming.run_bar_upsert(spark, f"{folder}/source{i}", table, f"{folder}/checkpoint{i}", files_per_trigger=4)
    want = bars.bar_latest(spark, _root()).toPandas()
    assert_frames_match(streaming.read_bar_table(spark, table).toPandas(), want)
    at = snapshots.newest(spark, table)
    bar_store.merge_bars(spark, feed.limit(5), table, f"{folder}/checkpoint1", 0)
    assert snapshots.newest(spark, table) == at
    with pytest.raises(Exception, match="(?i)exist"):
        snapshots.commit(spark, table, at - 1, [], [])


def test_bar_merge_is_idempotent_and_applies_corrections(spark, tmp_path):
    feed = read_table(spark, _root(), "bars_1m")
    table = str(tmp_path / "bars")
    once = bar_store.merge_bars(spark, feed, table).toPandas()
    twice = bar_store.merge_bars(spark, feed.limit(100), table).toPandas()
    assert_frames_match(twice, once)
    one = once.iloc[0]
    corrected = spark.createDataFrame(
        [(one.symbol, one.bar_start.to_pydatetime(), 1.0, 2.0, 0.5, 1.5, 10.0, 3, 99,
          one.received_at.to_pydatetime())],
        feed.schema)
    before = {r[:2]: r[2] for r in snapshots.manifest(spark, table)}
    after = bar_store.merge_bars(spark, corrected, table)
    now = {r[:2]: r[2] for r in snapshots.manifest(spark, table)}
    changed = {day for (part, day), folder in now.items() if before.get((part, day)) != folder}
    assert changed == {one.bar_start.date()}
    row = after.where((F.col("symbol") == one.symbol) & (F.col("bar_start") == one.bar_start)
                      ).first()
    assert row["revision"] == 99 and row["close"] == 1.5
    assert after.count() == len(once)


def _publish(spark, df, order, folder, pieces):
    tagged = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(*order)))
    os.makedirs(f"{folder}/source", exist_ok=True)
    for i in range(1, pieces + 1):
        stage = f"{folder}/stage/{i:03d}"
        tagged.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(stage)
        for j, part in enumerate(sorted(glob.glob(f"{stage}/part-*"))):
            os.rename(part, f"{folder}/source/{i:03d}-{j}.parquet")


def test_bar_stream_equals_latest_bars_after_restart(spark, tmp_path):
    folder = str(tmp_path)
    feed = read_table(spark, _root(), "bars_1m")
    _publish(spark, feed.where(F.dayofmonth("received_at") < 15), ["received_at"],
             f"{folder}/a", 2)
    os.rename(f"{folder}/a/source", f"{folder}/source")
    streaming.run_bar_upsert(spark, f"{folder}/source", f"{folder}/table", f"{folder}/ckpt")
    _publish(spark, feed.where(F.dayofmonth("received_at") >= 15), ["received_at"],
             f"{folder}/b", 2)
    for f in sorted(glob.glob(f"{folder}/b/source/*")):
        os.rename(f, f"{folder}/source/b-{os.path.basename(f)}")
    streaming.run_bar_upsert(spark, f"{folder}/source", f"{folder}/table", f"{folder}/ckpt")
    got = streaming.read_bar_table(spark, f"{folder}/table").toPandas()
    assert_frames_match(got, bars.bar_latest(spark, _root()).toPandas())


def test_print_stream_bars_equal_batch_bars(spark, tmp_path):
    folder = str(tmp_path)
    feed = read_table(spark, _root(), "trade_prints")
    _publish(spark, feed, ["received_at", "print_id"], folder, 3)
    streaming.run_print_bars(spark, f"{folder}/source", f"{folder}/table", f"{folder}/ckpt",
                             files_per_trigger=2)
    streaming.run_print_bars(spark, f"{folder}/source", f"{folder}/table", f"{folder}/ckpt")
    got = streaming.read_print_bars(spark, f"{folder}/table").toPandas()
    assert_frames_match(got, prints.ohlc_bars(spark, _root()).toPandas())


def test_print_stream_carries_only_what_bars_need(spark, tmp_path, monkeypatch):
    seen, partials = [], streaming._partials
    monkeypatch.setattr(streaming, "_partials", lambda batch: seen.append(batch.columns) or partials(batch))
    row = "1L AS print_id, 'A' AS symbol, 'X' AS venue, timestamp '2024-03-04 10:00:01' AS ts, timestamp '2024-03-04 10:00:02' AS received_at"
    spark.sql(f"SELECT {row}, 5D AS price, 2D AS qty, 'buy' AS side, array('late') AS conditions").write.parquet(f"{tmp_path}/source")
    streaming.run_print_bars(spark, f"{tmp_path}/source", f"{tmp_path}/table", f"{tmp_path}/ckpt")
    assert [set(columns) for columns in seen] == [{"print_id", "symbol", "ts", "price", "qty"}]
    assert [r["notional"] for r in streaming.read_print_bars(spark, f"{tmp_path}/table").collect()] == [10.0]


def test_print_stream_moves_only_stored_bars_to_merge_a_minute(spark, tmp_path, monkeypatch):
    """Two batches share a minute, also for prints without a symbol; print 1 comes again."""
    versions, plans = [], []
    read, combine = snapshots.manifest, streaming._combine
    monkeypatch.setattr(snapshots, "manifest", lambda *a: versions.append(a[2:]) or read(*a))
    monkeypatch.setattr(streaming, "_combine", lambda parts: plans.append(combine(parts)._jdf.queryExecution().executedPlan().toString()) or combine(parts))
    for batch in ([(1, "A", 5.0), (2, None, 7.0)], [(1, "A", 5.0), (3, "A", 6.0), (4, None, 8.0)]):
        rows = spark.createDataFrame(batch, "print_id long, symbol string, price double")
        rows.selectExpr("*", "timestamp '2024-03-04 10:00:00' + make_interval(0, 0, 0, 0, 0, 0, print_id) AS ts", "2D AS qty").write.mode("append").parquet(f"{tmp_path}/source")
        streaming.run_print_bars(spark, f"{tmp_path}/source", f"{tmp_path}/table", f"{tmp_path}/ckpt", files_per_trigger=100)
    assert versions == [(0,), (1,)]  # each batch reads the manifest once
    assert plans[1].index("Union") < plans[1].index("Exchange")
    got = {r["symbol"]: (r["open"], r["close"], r["volume"], r["trades"]) for r in streaming.read_print_bars(spark, f"{tmp_path}/table").collect()}
    assert got == {"A": (5.0, 6.0, 4.0, 2), None: (7.0, 8.0, 4.0, 2)}


def test_window_stream_equals_batch_windows(spark, tmp_path):
    folder = str(tmp_path)
    feed = read_table(spark, _root(), "bars_1m")
    _publish(spark, feed, ["received_at"], folder, 3)
    streaming.run_instrument_sma_stream(spark, f"{folder}/source", f"{folder}/table",
                                        f"{folder}/ckpt")
    got = streaming.read_window_table(spark, f"{folder}/table").toPandas()
    assert_frames_match(got, bars.instrument_sma(spark, _root()).toPandas())


def test_tick_stream_equals_ingest_job(spark, tmp_path):
    folder = str(tmp_path)
    lines = read_table(spark, _root(), "tick_lines")
    _publish(spark, lines, ["path", "line_no"], folder, 3)
    streaming.run_tick_ingest(spark, f"{folder}/source", f"{folder}/ticks", f"{folder}/q",
                              f"{folder}/ckpt")
    got = spark.read.parquet(f"{folder}/ticks").select(
        "path", "line_no", "instrument", "timestamp", "open", "high", "low", "close", "volume")
    want = jobs.tick_ingest(spark, lines, str(tmp_path / "batch"))
    assert_frames_match(got.toPandas(), want.toPandas())
    assert spark.read.parquet(f"{folder}/q").count() == ticks.tick_rejects(spark, _root()).count()
