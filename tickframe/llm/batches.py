"""How many documents Python gets at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Rows in a batch.  Spark's default is made for numbers; as many documents can
#: take hundreds of megabytes in every task.
DOCUMENTS = 1000


def short_batches(spark: SparkSession) -> None:
    """Hand over documents in short batches from now on in this session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", DOCUMENTS)
