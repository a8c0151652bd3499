"""Keyed tables kept as day-partitioned, committed versions.

A table folder holds data folders ``data/<write id>/<part>/part_day=<d>`` and
manifests ``manifest/v=<n>``: small Parquet tables with one row per ``(part,
day)`` naming the data folder that holds the current rows of that day.  A new
version rewrites only the days it touches and copies the manifest rows of every
other day, so its cost follows the size of the change, not of the table.
Nothing is ever modified or deleted.

Any number of writers can share a table.  A version becomes visible by renaming
its finished manifest to the next free number; when another writer took that
number meanwhile, the commit fails and can be repeated on the new state.  The
manifest also remembers the last batch of every writer, so that a stream which
replays a batch after a restart finds it applied.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.sources.files import list_names, publish

MANIFEST_SCHEMA = "part STRING, day DATE, folder STRING, batch BIGINT"

#: Marks manifest rows that hold a writer's last batch instead of data.
WRITER = "#writer"

#: A day's rows are written by up to this many tasks, by symbol.
DAY_FILES = 16


def any_day(number: Column) -> Column:
    """A date to partition by for any day number, also one that no date has: numbers
    wrap around after a century."""
    return F.date_from_unix_date(F.pmod(number, F.lit(36_525)).cast("int"))


def newest(spark: SparkSession, table: str) -> int:
    """The number of the newest version; 0 for a new table."""
    names = list_names(spark, f"{table}/manifest")
    return max((int(n[2:]) for n in names if n.startswith("v=")), default=0)


def manifest(spark: SparkSession, table: str, number: int | None = None) -> list[tuple]:
    """The manifest rows of a version, by default the newest."""
    number = newest(spark, table) if number is None else number
    if not number:
        return []
    rows = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{table}/manifest/v={number}").collect()
    return [tuple(r) for r in rows]


def is_applied(spark: SparkSession, table: str, writer: str, batch: int, known: list[tuple] | None = None) -> bool:
    """Whether a writer has already committed this batch, or a later one.  ``known`` are
    the manifest rows, where they have been read."""
    return any(part == WRITER and name == writer and last >= batch
               for part, _, name, last in (manifest(spark, table) if known is None else known))


def read(spark: SparkSession, table: str, part: str,
         days: list[dt.date] | None = None, known: list[tuple] | None = None) -> DataFrame | None:
    """Current rows of one part, optionally only of ``days``; None when the
    table has no rows for them.  ``known`` are the manifest rows of the version to read."""
    wanted = None if days is None else set(days)
    folders = sorted(f for p, d, f, _ in (manifest(spark, table) if known is None else known)
                     if p == part and (wanted is None or d in wanted))
    if not folders:
        return None
    return spark.read.parquet(*folders)


def touched_days(df: DataFrame, column: str) -> list[dt.date]:
    """The distinct UTC dates of ``column`` in ``df`` (a change set)."""
    return sorted(r[0] for r in df.select(F.to_date(column)).distinct().collect()
                  if r[0] is not None)


def commit(spark: SparkSession, table: str, base: int, days: list[dt.date],
           parts: list[tuple[str, str, object]],
           writer: str | None = None, batch: int | None = None, known: list[tuple] | None = None) -> None:
    """Commit the version after ``base``: the parts' rows replace those of ``days``.

    ``base`` is the version that the new rows were made from; the commit fails
    when there is a newer one.  ``parts`` lists ``(name, day column, DataFrame or
    function)``; a function receives a reader of the parts written so far and
    returns the DataFrame, so later parts can be derived from an earlier one
    without recomputing it.  Each DataFrame must hold rows of ``days`` only and
    have a ``symbol``.  ``known`` are the manifest rows of ``base``, where they have been read.
    """
    write_id = uuid.uuid4().hex[:16]
    written: dict[str, str] = {}
    rows = []

    def reader(name: str) -> DataFrame:
        return spark.read.parquet(written[name])

    for name, day_col, part in parts:
        df = part(reader) if callable(part) else part
        folder = f"{table}/data/{write_id}/{name}"
        out = df.withColumn("part_day", F.to_date(day_col))
        out = out.repartition("part_day", F.pmod(F.xxhash64("symbol"), F.lit(DAY_FILES)))
        out.write.mode("errorifexists").partitionBy("part_day").parquet(folder)
        written[name] = folder
        present = set(list_names(spark, folder))
        for d in days:
            if f"part_day={d.isoformat()}" in present:
                rows.append((name, d, f"{folder}/part_day={d.isoformat()}", None))
    kept = [r for r in (manifest(spark, table, base) if known is None else known) if r[1] not in set(days) and (r[0], r[2]) != (WRITER, writer)]
    if writer is not None:
        rows.append((WRITER, None, writer, batch))
    draft = f"{table}/drafts/{write_id}"
    spark.createDataFrame(kept + rows, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(draft)
    publish(spark, draft, f"{table}/manifest/v={base + 1}")
