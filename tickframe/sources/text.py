"""Plain-text tick export files: one row per line, with the file it came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def relative_path(file_path: Column, root: str) -> Column:
    """The part of a file URI below ``root`` (``exports/X/X_1.csv``)."""
    bare = root.rstrip("/")
    if bare.startswith("file:"):
        bare = bare[len("file:"):]
    # _metadata.file_path is a URI such as file:///a/b; strip scheme and root.
    no_scheme = F.regexp_replace(file_path, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    return F.when(F.startswith(no_scheme, F.lit(bare + "/")),
                  F.substring(no_scheme, len(bare) + 2, 1 << 30)).otherwise(no_scheme)


def read_tick_files(spark: SparkSession, root: str, pattern: str = "**") -> DataFrame:
    """Read every file under ``root`` as text lines: ``path STRING, value STRING``.

    No header handling or schema inference: every line of every file becomes a
    row, headers and junk included.  ``path`` is the file's path below
    ``root``.  Line ends ``\\n``, ``\\r\\n`` and ``\\r`` all end a line, so a
    trailing carriage return is not part of the value.
    """
    df = (spark.read.option("recursiveFileLookup", "true")
          .text(root))
    return df.select(relative_path(F.col("_metadata.file_path"), root).alias("path"),
                     F.col("value"))


def write_text(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row from ``column``: no header, unordered part files."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)
