"""Reading the corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.session import fresh_dir


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bounded_batches(spark: SparkSession, size: str = "2m") -> None:
    """Caps what Python workers get at once by its size, as 10,000 texts may be large.

    Spark reads the setting when a result is computed, so it stays for the session. A size that
    the session already has is kept.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, size)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """``df`` computed once and kept as a table in the shared working folder, or at a new ``path``.

    Later steps read the files, so a lost executor costs at most its own tasks, and Spark may
    delete the shuffle files of this step as soon as the table is written.
    """
    spark = df.sparkSession
    path = path or fresh_dir(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, column: str, label: str) -> DataFrame:
    """``df`` with a unique number for every row, kept as a table.

    The numbers go by Spark's partitions. A second scan may be cut otherwise, for example after
    executors were lost, so all steps have to read the numbers that were written.
    """
    return stored(df.withColumn(column, F.monotonically_increasing_id()), label)
