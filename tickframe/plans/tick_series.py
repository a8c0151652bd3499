"""A lasting tick series per instrument, fed by export files as they arrive.

Files come in any order, again, or as longer versions of earlier ones.  The table
holds one tick per instrument and timestamp: the one on the line with the greatest
path and line number of all lines seen.  Taking the greatest doesn't depend on what
was loaded when, so any split or repetition of loads gives the same table.

Both tables are kept as committed versions (:mod:`tickframe.sources.snapshots`).  A load
rewrites only the parts that its ticks fall into: days of trading for the series,
and pieces of files for the lines that can't be used.  Day numbers wrap around after a
century, which also spreads out timestamps that aren't in seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import bars as B
from tickframe.operators import ticks as T
from tickframe.plans.ticks import tick_lines
from tickframe.session import fresh_dir, materialize
from tickframe.sources import snapshots

SERIES = ("instrument STRING, timestamp BIGINT, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, "
          "path STRING, line_no BIGINT")
QUARANTINE = "path STRING, line_no BIGINT, value STRING"
#: Lines of a file that are kept together in the quarantine.
PIECE = 100_000


def _merge(spark: SparkSession, table: str, name: str, rows: DataFrame, key: list[str]) -> None:
    """Merge rows into a table, keeping the greatest ``_rank`` of each key."""
    base = snapshots.newest(spark, table)
    parts = snapshots.touched_days(rows, "_part")
    if not parts:
        return
    stored = snapshots.read(spark, table, name, parts)
    if stored is not None:
        rows = rows.unionByName(stored.select(rows.columns))
    carried = [c for c in rows.columns if c not in key]
    best = rows.groupBy(*key).agg(F.max(F.struct("_rank", *[c for c in carried if c != "_rank"])).alias("_best"))
    snapshots.commit(spark, table, base, parts, [(name, "_part", best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in carried]))])


def load_ticks(spark: SparkSession, lines: DataFrame, table: str, pattern: str = "%") -> DataFrame:
    """Load the files whose path is LIKE ``pattern`` and return the whole series.

    ``lines`` has ``path``, ``line_no`` and ``value``.  A line is usable when it reads
    as a tick with possible prices; every other line is in the quarantine once.
    A load that fails half-way can be run again.
    """
    typed = materialize(T.split_lines(lines.where(F.col("path").like(pattern)), volume=True)
                        .withColumn("usable", F.col("kept") & B.price_fault().isNull()))
    rank = F.struct("path", "line_no")
    ticks = typed.where("usable").select(
        T.instrument_of_path(F.col("path")).alias("symbol"), "timestamp", rank.alias("_rank"), "open", "high", "low", "close", "volume",
        snapshots.any_day(F.floor(F.col("timestamp") / 86_400)).alias("_part"))
    unusable = typed.where("not usable").select(
        F.col("path").alias("symbol"), "line_no", F.lit(0).alias("_rank"), "value",
        snapshots.any_day(F.xxhash64("path", F.floor(F.col("line_no") / PIECE))).alias("_part"))
    _merge(spark, f"{table}/series", "ticks", ticks, ["symbol", "timestamp"])
    _merge(spark, f"{table}/quarantine", "lines", unusable, ["symbol", "line_no"])
    return read_series(spark, table)


def read_series(spark: SparkSession, table: str) -> DataFrame:
    """The series of all instruments, one row per instrument and timestamp."""
    rows = snapshots.read(spark, f"{table}/series", "ticks")
    if rows is None:
        return spark.createDataFrame([], SERIES)
    return rows.select(F.col("symbol").alias("instrument"), "timestamp", "open", "high", "low", "close", "volume", "_rank.path", "_rank.line_no")


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Every unusable line that was loaded, once."""
    rows = snapshots.read(spark, f"{table}/quarantine", "lines")
    return spark.createDataFrame([], QUARANTINE) if rows is None else rows.select(F.col("symbol").alias("path"), "line_no", "value")


def tick_series_job(spark: SparkSession, root: str, table: str | None = None, pattern: str = "%") -> DataFrame:
    """Load the chosen files of ``tick_lines`` into the series at ``table``."""
    return load_ticks(spark, tick_lines(spark, root), table or fresh_dir(spark, "tick_series"), pattern)


# Reference SQL (DuckDB dialect, tables registered as views under their names): the
# series after all lines have been loaded.
def _series_sql() -> str:
    from tickframe.plans.jobs import TICK_TABLE_SQL

    return f"""
SELECT instrument, "timestamp", open, high, low, close, volume, path, line_no
FROM ({TICK_TABLE_SQL})
WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
  AND low <= open AND open <= high AND low <= close AND close <= high
QUALIFY row_number() OVER (PARTITION BY instrument, "timestamp" ORDER BY path DESC, line_no DESC) = 1
"""


ONE_TICK_PER_TIMESTAMP_SQL = _series_sql()
