"""Batch jobs that read input files or tables and write their outputs.

Each job writes to folders it is given and returns the written result read
back, so that the caller's plan starts from the written table rather than
re-running the job's lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import ticks as T
from tickframe.operators import windows as W
from tickframe.sources.text import read_tick_files


def enrich_lines(lines: DataFrame) -> DataFrame:
    """Lines to window results: ``window_start, timestamp, period, sma, line``.

    All lines form one series.  Unreadable lines are dropped silently; each
    non-empty 6-minute window with a 1-minute slide gives one row, and
    ``line`` is its text form ``timestamp,period,sma``.
    """
    windows = W.window_indicators(T.parse_ticks(lines), {"sma": W.sma()},
                                  floor_latest_at_zero=True)
    return windows.withColumn("line", W.result_line(F.col("timestamp"), F.col("period"),
                                                    F.col("sma")))


def enrich_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Read text files under ``input_path``, write the window lines to
    ``output_path/lines`` (text part files, no header, unordered) and the
    typed results to ``output_path/windows`` (Parquet)."""
    lines = read_tick_files(spark, input_path)
    result = enrich_lines(lines)
    windows_path = f"{output_path}/windows"
    result.write.mode("errorifexists").parquet(windows_path)
    written = spark.read.parquet(windows_path)
    written.select("line").write.mode("errorifexists").text(f"{output_path}/lines")
    return written


def enrich_by_file_job(spark: SparkSession, lines: DataFrame, output_path: str) -> DataFrame:
    """Windowed indicators per export file.  Writes one text folder of
    ``timestamp,period,sma`` lines per path (``output_path/lines/path=...``)
    and the typed results as Parquet under ``output_path/windows``."""
    from tickframe.plans.ticks import enrich_by_file_windows

    result = enrich_by_file_windows(lines)
    windows_path = f"{output_path}/windows"
    result.write.mode("errorifexists").parquet(windows_path)
    written = spark.read.parquet(windows_path)
    (written.select("path", W.result_line(F.col("timestamp"), F.col("period"), F.col("sma"))
                    .alias("value"))
     .write.mode("errorifexists").partitionBy("path").text(f"{output_path}/lines"))
    return written.select("path", "window_start", "timestamp", "period", "sma")


def write_new(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a folder that must not exist yet, and read it back."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


def tick_export_job(spark: SparkSession, root: str, output_path: str | None = None
                    ) -> DataFrame:
    """Write the cleaned ticks as normalised five-field text lines (no header)
    to a new folder and return them keyed by path and line number."""
    from tickframe.plans.ticks import tick_export
    from tickframe.session import fresh_dir

    output_path = output_path or fresh_dir(spark, "tick_export")
    lines = write_new(spark, tick_export(spark, root), f"{output_path}/table")
    write_new(spark, lines.select(F.col("line").alias("value")), f"{output_path}/lines", "text")
    return lines


def text_sink(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Write the window results as ``timestamp,period,sma`` text part files and
    read the folder back as plain text: one ``line`` per written row."""
    from tickframe.plans.ticks import result_format
    from tickframe.session import fresh_dir

    output_path = output_path or fresh_dir(spark, "text_sink")
    lines = result_format(spark, root).select(F.col("line").alias("value"))
    back = write_new(spark, lines, f"{output_path}/lines", "text")
    return back.select(F.col("value").alias("line"))


def enrich_by_file(spark: SparkSession, root: str, output_path: str | None = None
                   ) -> DataFrame:
    """The windowed indicator job per export file of the ``tick_lines`` table."""
    from tickframe.plans.ticks import tick_lines
    from tickframe.session import fresh_dir

    output_path = output_path or fresh_dir(spark, "enrich_by_file")
    return enrich_by_file_job(spark, tick_lines(spark, root), output_path)


TICK_TABLE = ("path STRING, line_no BIGINT, instrument STRING, timestamp BIGINT, open DOUBLE, "
              "high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE")
QUARANTINE_TABLE = "path STRING, line_no BIGINT, value STRING"


def tick_ingest(spark: SparkSession, lines: DataFrame, output_path: str) -> DataFrame:
    """Add every line that isn't loaded yet to exactly one of two tables.

    Readable lines become typed ticks in ``output_path/ticks`` partitioned by
    instrument (the second path component); the rest go unchanged to
    ``output_path/quarantine``.  A line is known by its path and number, so the
    job can be run again over old and new files together, also after a run that
    failed half-way.  Run one job at a time on a folder.
    """
    from tickframe.session import materialize
    from tickframe.sources.files import list_names

    ticks_path, quarantine_path = f"{output_path}/ticks", f"{output_path}/quarantine"
    for path, schema in ((ticks_path, TICK_TABLE), (quarantine_path, QUARANTINE_TABLE)):
        if list_names(spark, path):
            loaded = spark.read.schema(schema).parquet(path).select("path", "line_no")
            lines = lines.join(loaded, ["path", "line_no"], "left_anti")
    routed = materialize(T.split_lines(lines, volume=True).withColumn(
        "instrument", T.instrument_of_path(F.col("path"))))
    ticks = routed.where("kept").select(
        "path", "line_no", "instrument", "timestamp", "open", "high", "low", "close", "volume")
    ticks.write.mode("append").partitionBy("instrument").parquet(ticks_path)
    routed.where("not kept").select("path", "line_no", "value").write.mode("append").parquet(quarantine_path)
    return spark.read.schema(TICK_TABLE).parquet(ticks_path).select(ticks.columns)


def tick_ingest_job(spark: SparkSession, root: str, output_path: str | None = None
                    ) -> DataFrame:
    """Load the ``tick_lines`` table into the tick table and the quarantine."""
    from tickframe.plans.ticks import tick_lines
    from tickframe.session import fresh_dir

    output_path = output_path or fresh_dir(spark, "tick_ingest")
    return tick_ingest(spark, tick_lines(spark, root), output_path)


def _tick_table_sql() -> str:
    from tickframe.plans.ticks import TYPED_LINES_SQL

    return f"""
SELECT path, line_no, regexp_extract(path, '^[^/]*/([^/]*)/', 1) AS instrument,
       "timestamp", open, high, low, close, volume
FROM ({TYPED_LINES_SQL})
WHERE "timestamp" IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
  AND low IS NOT NULL AND close IS NOT NULL
"""


# Reference SQL (DuckDB dialect, tables registered as views under their
# names): the rows of the tick table written by the ingest job.
TICK_TABLE_SQL = _tick_table_sql()
