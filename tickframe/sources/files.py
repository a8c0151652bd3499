"""Small file-system helpers over Hadoop's FileSystem API, so that jobs work
the same on local disks and shared cluster storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a finished folder to its final name, which must still be free."""
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    fs, source = _fs_path(spark, draft)
    target = fs.makeQualified(hadoop.Path(path))
    fs.mkdirs(target.getParent())
    context = hadoop.FileContext.getFileContext(target.toUri(), sc._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(source), target, sc._gateway.new_array(hadoop.Options.Rename, 0))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]
