"""Queries over the raw tick export lines (table ``tick_lines``).

Each export file is one instrument series; a line is kept or dropped by the
tick grammar of :mod:`tickframe.functions.literals`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import ticks as T
from tickframe.operators import windows as W
from tickframe.sources.tables import read_table


def tick_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tick_lines")


def tick_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed ticks of every readable line: path, line_no, timestamp and prices."""
    return T.parse_ticks(tick_lines(spark, root)).select(
        "path", "line_no", "timestamp", "open", "high", "low", "close")


def tick_drop_malformed(spark: SparkSession, root: str) -> DataFrame:
    """The kept lines themselves, untouched: the malformed-line filter alone."""
    kept = T.parse_ticks(tick_lines(spark, root), keep_value=True)
    return kept.select("path", "line_no", "value")


def tick_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every line the tick grammar drops, copied unchanged, as a quarantine."""
    return T.reject_lines(tick_lines(spark, root)).select("path", "line_no", "value")


def tick_volume(spark: SparkSession, root: str) -> DataFrame:
    """Kept lines with the optional sixth field read as volume (NULL if unreadable)."""
    return T.parse_ticks(tick_lines(spark, root), volume=True).select(
        "path", "line_no", "timestamp", "close", "volume")


def tick_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Kept ticks with their event time as a timestamp.

    Times beyond Spark's timestamp range are already excluded by the grammar's
    +-9e12 s bound, so the conversion never overflows.
    """
    ticks = T.parse_ticks(tick_lines(spark, root))
    return ticks.select("path", "line_no", "timestamp",
                        F.timestamp_seconds("timestamp").alias("event_time"), "close")


def window_assign(spark: SparkSession, root: str) -> DataFrame:
    """Each kept tick once per sliding window it belongs to (size 360 s, slide 60 s)."""
    ticks = T.parse_ticks(tick_lines(spark, root))
    t = F.col("timestamp")
    k = F.explode(F.sequence(F.lit(0), F.lit(5))).alias("k")
    return (ticks.select("path", "line_no", "timestamp", "close", k)
            .select("path", "line_no", "timestamp",
                    (t - F.pmod(t, F.lit(60)) - F.col("k") * 60).alias("window_start"),
                    "close"))


def window_sma(spark: SparkSession, root: str) -> DataFrame:
    """All kept ticks as one series: per non-empty 6-minute window (1-minute
    slide) the latest time (never below 0), the tick count and the mean close."""
    ticks = T.parse_ticks(tick_lines(spark, root))
    return W.window_indicators(ticks, {"sma": W.sma()}, floor_latest_at_zero=True)


enrich_ticks = window_sma


def indicator_map(spark: SparkSession, root: str) -> DataFrame:
    """Window results with their indicators as a name-keyed map, exploded to
    flat rows (maps cannot be compared or deduplicated directly)."""
    windows = window_sma(spark, root)
    with_map = windows.select("window_start", "timestamp", "period",
                              W.indicator_map(windows, {"SMA": "sma"}).alias("indicators"))
    return with_map.select("window_start", "timestamp", "period",
                           F.explode("indicators").alias("key", "indicator")).select(
        "window_start", "timestamp", "period", "key",
        F.col("indicator.name").alias("name"), F.col("indicator.value").alias("value"))


def indicator_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Window results with the SMA read back from the map by name, and a name
    the map lacks, which reads as NULL."""
    windows = window_sma(spark, root)
    m = W.indicator_map(windows, {"SMA": "sma"})
    return windows.select("window_start", "timestamp", "period",
                          W.lookup(m, "SMA").alias("sma"),
                          W.lookup(m, "EMA").alias("ema"))


def result_format(spark: SparkSession, root: str) -> DataFrame:
    """Window results as text lines ``timestamp,period,sma``."""
    windows = window_sma(spark, root)
    return windows.select("window_start", W.result_line(
        F.col("timestamp"), F.col("period"), F.col("sma")).alias("line"))


def tick_export(spark: SparkSession, root: str) -> DataFrame:
    """Kept ticks as normalised five-field lines, keyed by path and line number."""
    return T.export_lines(T.parse_ticks(tick_lines(spark, root)))


def file_parse_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: lines, kept, rejected, empty and repeated lines, time range."""
    return T.file_summary(tick_lines(spark, root))


def enrich_by_file_windows(lines: DataFrame) -> DataFrame:
    """The windowed indicator job per export file: each path is its own series."""
    ticks = T.parse_ticks(lines)
    return W.window_indicators(ticks, {"sma": W.sma()}, by=("path",),
                               floor_latest_at_zero=True)


# Reference SQL (DuckDB dialect, tables registered as views under their
# names): the same results stated directly, used by the tests.

_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_FLOAT_RE = (r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|"
             r"(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))")


def _float_sql(field: str) -> str:
    t = _TRIM.format(x=field)
    return (f"CASE WHEN regexp_full_match({t}, '{_FLOAT_RE}') "
            f"THEN TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE) END")


TYPED_LINES_SQL = f"""
SELECT path, line_no, value,
  CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+')
        AND TRY_CAST(f[1] AS BIGINT) BETWEEN -9000000000000 AND 9000000000000
       THEN TRY_CAST(f[1] AS BIGINT) END AS "timestamp",
  CASE WHEN len(f) >= 5 THEN {_float_sql('f[2]')} END AS open,
  CASE WHEN len(f) >= 5 THEN {_float_sql('f[3]')} END AS high,
  CASE WHEN len(f) >= 5 THEN {_float_sql('f[4]')} END AS low,
  CASE WHEN len(f) >= 5 THEN {_float_sql('f[5]')} END AS close,
  CASE WHEN len(f) >= 6 THEN {_float_sql('f[6]')} END AS volume
FROM (SELECT path, line_no, value, string_split(value, ',') AS f FROM tick_lines)
"""

KEPT_TICKS_SQL = f"""
SELECT path, line_no, "timestamp", open, high, low, close
FROM ({TYPED_LINES_SQL})
WHERE "timestamp" IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
  AND low IS NOT NULL AND close IS NOT NULL
"""

REJECTED_LINES_SQL = f"""
SELECT path, line_no, value FROM ({TYPED_LINES_SQL})
WHERE "timestamp" IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
"""

KEPT_TICKS_WITH_VOLUME_SQL = f"""
SELECT path, line_no, "timestamp", close, volume FROM ({TYPED_LINES_SQL})
WHERE "timestamp" IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
  AND low IS NOT NULL AND close IS NOT NULL
"""

SLIDING_WINDOW_SMA_SQL = f"""
SELECT t - ((t % 60) + 60) % 60 - 60 * k AS window_start,
       greatest(max(t), 0) AS "timestamp", CAST(count(*) AS INTEGER) AS period,
       sum(close) / count(*) AS sma
FROM (SELECT "timestamp" AS t, close FROM ({KEPT_TICKS_SQL})), range(6) r(k)
GROUP BY 1
"""

SLIDING_WINDOW_SMA_BY_FILE_SQL = f"""
SELECT path, t - ((t % 60) + 60) % 60 - 60 * k AS window_start,
       greatest(max(t), 0) AS "timestamp", CAST(count(*) AS INTEGER) AS period,
       sum(close) / count(*) AS sma
FROM (SELECT path, "timestamp" AS t, close FROM ({KEPT_TICKS_SQL})), range(6) r(k)
GROUP BY 1, 2
"""

FILE_SUMMARY_SQL = f"""
SELECT path, count(*) AS lines,
  count(*) FILTER (WHERE kept) AS kept, count(*) FILTER (WHERE NOT kept) AS rejected,
  count(*) FILTER (WHERE value = '' OR value = chr(13)) AS empty_lines,
  count(*) - count(DISTINCT value) AS duplicate_lines,
  min("timestamp") FILTER (WHERE kept) AS min_ts, max("timestamp") FILTER (WHERE kept) AS max_ts,
  count(DISTINCT "timestamp") FILTER (WHERE kept) AS distinct_ts
FROM (SELECT *, ("timestamp" IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
                 AND low IS NOT NULL AND close IS NOT NULL) AS kept FROM ({TYPED_LINES_SQL}))
GROUP BY path
"""
