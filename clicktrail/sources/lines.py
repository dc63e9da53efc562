"""Line files: reading text logs, lists and dictionaries, and writing text outputs."""

from __future__ import annotations

from contextlib import contextmanager
from typing import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str], partitions: int = 0) -> DataFrame:
    """One row ``line`` per text line of a file, folder or glob.

    With ``partitions > 0`` the lines are spread over that many partitions, for
    inputs that arrive as one unsplittable (compressed) file.
    """
    df = spark.read.text(path).withColumnRenamed("value", "line")
    return df.repartition(partitions) if partitions > 0 else df


def read_ordered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines with their position: ``file`` (path), ``block`` (start offset of the
    split the line was read from), ``line_no`` (increasing within a split, not
    contiguous) and ``line``.

    Sorting by (file, block, line_no) gives the lines in file order, files in
    name order, even when one file is read as several splits that land in
    partitions of any order.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def read_watchlist(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Watched terms, one per line, untrimmed; a blank line is the term ``""``."""
    return spark.read.text(path).select(F.col("value").alias("term"))


def write_lines(df: DataFrame, path: str, partitions: int = 0) -> None:
    """Writes a one-column text DataFrame as text part files; fails if ``path`` exists.

    Row order is kept as the DataFrame gives it, unless ``partitions > 0``
    redistributes the rows into that many files.
    """
    out = df.repartition(partitions) if partitions > 0 else df
    out.write.mode("errorifexists").text(path)


def write_if_nonempty(df: DataFrame, path: str, n_rows: int | None = None) -> bool:
    """Writes like :func:`write_lines` only when there is a row; returns whether it wrote.

    An empty result creates no folder. Pass ``n_rows`` when the count is known
    already to skip the emptiness probe.
    """
    has_rows = (n_rows > 0) if n_rows is not None else not df.isEmpty()
    if has_rows:
        write_lines(df, path)
    return has_rows


def explode_lines(df: DataFrame, column: str) -> DataFrame:
    """One row per line embedded in ``column`` (split at newlines, trailing empty lines ignored).

    Text read by :func:`read_lines` holds no newlines, so this changes nothing on it.
    """
    pieces = F.split(F.regexp_replace(F.col(column), r"\n+\z", ""), "\n", -1)
    return df.withColumn(column, F.explode(pieces))


def write_run(outputs: dict[str, DataFrame], prefix: str, stamp: int | str) -> dict[str, str]:
    """Writes sibling text outputs at ``prefix + stamp + suffix`` (the dict keys are suffixes).

    One stamp is shared by the whole run, so a rerun with a new stamp writes new
    folders and never touches earlier ones; an existing folder fails the write.
    Returns suffix -> path.
    """
    paths = {}
    for suffix, df in outputs.items():
        path = f"{prefix}{stamp}{suffix}"
        write_lines(df, path)
        paths[suffix] = path
    return paths


@contextmanager
def reused(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keeps a dataset that feeds several outputs for the duration of the block."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
