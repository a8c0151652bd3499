"""Raw tick lines to typed ticks, the reject quarantine and normalised export.

The input is any DataFrame with a ``value STRING`` column holding one line
each; other columns (``path``, ``line_no``) are carried along.  Parsing is a
row-local projection and filter, so it needs no shuffle and works the same on
batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.literals import (TIMESTAMP_LIMIT, cast_float, is_tick_line,
                                          java_double_text, parse_float, split_fields)

PRICE_COLUMNS = ("open", "high", "low", "close")


def _readable(value: Column) -> Column:
    """The keep rule: the line grammar matches and the timestamp is in range."""
    ts = F.get(split_fields(value), 0).try_cast("bigint")
    return F.coalesce(is_tick_line(value) & ts.between(-TIMESTAMP_LIMIT, TIMESTAMP_LIMIT),
                      F.lit(False))


def _casts(value: Column, volume: bool) -> list[Column]:
    """Typed fields of a line known to be readable."""
    fields = split_fields(value)
    cols = [F.get(fields, 0).try_cast("bigint").alias("timestamp")]
    cols += [cast_float(F.get(fields, i + 1)).alias(name)
             for i, name in enumerate(PRICE_COLUMNS)]
    if volume:
        cols.append(parse_float(F.get(fields, 5)).alias("volume"))
    return cols


def _typed_fields(value: Column, volume: bool) -> list[Column]:
    ok = _readable(value)
    names = ["timestamp", *PRICE_COLUMNS] + (["volume"] if volume else [])
    casts = _casts(value, volume)
    return [ok.alias("kept")] + [F.when(ok, c).alias(n) for c, n in zip(casts, names)]


def with_tick_fields(lines: DataFrame, volume: bool = False) -> DataFrame:
    """Add ``kept`` and the typed fields of each line (NULL unless kept)."""
    carried = [c for c in lines.columns
               if c not in ("kept", "timestamp", *PRICE_COLUMNS, "volume")]
    return lines.select(*carried, *_typed_fields(F.col("value"), volume))


def is_kept() -> Column:
    """True for a line whose timestamp and four prices all read."""
    return F.col("kept")


def parse_ticks(lines: DataFrame, volume: bool = False, keep_value: bool = False) -> DataFrame:
    """Typed ticks of the readable lines; unreadable lines vanish silently.

    A line is kept when it has at least five fields, the first is an integer
    of epoch seconds within +-9e12, and the next four are floating literals.
    Further fields are ignored; with ``volume=True`` a sixth field is read as
    ``volume`` and is NULL when absent or unreadable, without dropping the line.
    NaN and infinite prices are kept, and prices are not otherwise checked.
    """
    carried = [c for c in lines.columns if c not in ("timestamp", *PRICE_COLUMNS, "volume")]
    typed = lines.where(_readable(F.col("value"))).select(*carried,
                                                          *_casts(F.col("value"), volume))
    return typed if keep_value else typed.drop("value")


def reject_lines(lines: DataFrame) -> DataFrame:
    """Exactly the lines :func:`parse_ticks` drops, with their columns unchanged."""
    return lines.where(~_readable(F.col("value")))


def split_lines(lines: DataFrame, volume: bool = True) -> DataFrame:
    """Every line once, typed, with a ``kept`` flag, for jobs that route lines
    to the tick table or the quarantine in one pass."""
    return with_tick_fields(lines, volume)


def instrument_of_path(path: Column) -> Column:
    """The text between the first and second slash of an export path."""
    return F.regexp_extract(path, r"^[^/]*/([^/]*)/", 1)


def tick_text(ticks: DataFrame) -> Column:
    """A tick as a five-field line ``timestamp,open,high,low,close``.

    The timestamp is a plain integer and each price is written in Java
    notation (``8635.0``, ``1.0E7``, ``NaN``, ``-Infinity``, ``-0.0``).
    """
    return F.concat_ws(",", F.col("timestamp").cast("string"),
                       *[java_double_text(F.col(c)) for c in PRICE_COLUMNS])


def export_lines(ticks: DataFrame, keys: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Normalised text lines of cleaned ticks, one per tick."""
    return ticks.select(*keys, tick_text(ticks).alias("line"))


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines, kept and rejected counts, empty and repeated lines and the
    time range of the kept ticks.  One aggregation keyed by path."""
    typed = split_lines(lines, volume=False)
    per_value = (typed.groupBy("path", "value")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.sum(F.col("kept").cast("long")).alias("kept"),
                      F.min(F.when(F.col("kept"), F.col("timestamp"))).alias("min_ts"),
                      F.max(F.when(F.col("kept"), F.col("timestamp"))).alias("max_ts"),
                      F.first(F.when(F.col("kept"), F.col("timestamp")), ignorenulls=True)
                      .alias("ts")))
    # Equal values parse to equal timestamps, so distinct timestamps can be
    # counted over distinct values; this keeps the aggregation partial-mergeable.
    return (per_value.groupBy("path")
            .agg(F.sum("n").alias("lines"),
                 F.sum("kept").alias("kept"),
                 F.sum(F.when(F.col("value").isin("", "\r"), F.col("n")).otherwise(0))
                 .alias("empty_lines"),
                 (F.sum("n") - F.count(F.lit(1))).alias("duplicate_lines"),
                 F.min("min_ts").alias("min_ts"),
                 F.max("max_ts").alias("max_ts"),
                 F.count_distinct("ts").alias("distinct_ts"))
            .select("path", "lines", "kept", (F.col("lines") - F.col("kept")).alias("rejected"),
                    "empty_lines", "duplicate_lines", "min_ts", "max_ts", "distinct_ts"))
