"""The clean bar table: an idempotent, keyed merge of the vendor bar feed.

Each committed version (see :mod:`tickframe.sources.snapshots`) holds
``current`` (the newest delivered version of every bar seen, valid or not)
and the two tables split from it: ``clean`` (valid bars) and ``quarantine``
(invalid bars with the first failed check), all partitioned by day.  A merge
reads the current rows of the days its new rows fall on, resolves each
``(symbol, bar_start)`` to its newest version and commits those days again;
other days are untouched.  Merging rows already seen gives the same content
again, and a higher revision replaces the stored bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import bars as B
from tickframe.sources import snapshots


def read_part(spark: SparkSession, table: str, part: str = "clean",
              days: list | None = None) -> DataFrame | None:
    """The latest committed ``current``, ``clean`` or ``quarantine`` rows."""
    df = snapshots.read(spark, table, part, days)
    if df is None:
        return None
    cols = B.BAR_COLUMNS if part != "quarantine" else ["symbol", "bar_start", "revision",
                                                       "reason"]
    return df.select(*cols)


def merge_bars(spark: SparkSession, feed: DataFrame, table: str,
               writer: str | None = None, batch: int | None = None) -> DataFrame:
    """Merge ``feed`` rows into the bar table and return the new clean table.

    A stream names itself and its batch; a batch that it has already merged is
    skipped.  Batch jobs and streams can write to the same table: when two merge
    at the same time, the second fails and has to be repeated.
    """
    if writer is not None and snapshots.is_applied(spark, table, writer, batch):
        return _clean_or_empty(spark, table, feed)
    base = snapshots.newest(spark, table)
    rows = feed.select(*B.BAR_COLUMNS)
    days = snapshots.touched_days(rows, "bar_start")
    previous = read_part(spark, table, "current", days)
    if previous is not None:
        rows = rows.unionByName(previous)
    snapshots.commit(spark, table, base, days, [
        ("current", "bar_start", B.latest_bars(rows)),
        ("clean", "bar_start", lambda r: B.clean_bars(r("current").select(*B.BAR_COLUMNS))),
        ("quarantine", "bar_start",
         lambda r: B.quarantined_bars(r("current").select(*B.BAR_COLUMNS))),
    ], writer, batch)
    return _clean_or_empty(spark, table, feed)


def _clean_or_empty(spark: SparkSession, table: str, feed: DataFrame) -> DataFrame:
    clean = read_part(spark, table, "clean")
    return clean if clean is not None else feed.select(*B.BAR_COLUMNS).where(F.lit(False))


def bars_ingest_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the ``bars_1m`` feed into the clean bar table and return the clean rows."""
    from tickframe.session import fresh_dir
    from tickframe.sources.tables import read_table

    table = table or fresh_dir(spark, "bar_table")
    return merge_bars(spark, read_table(spark, root, "bars_1m"), table)
