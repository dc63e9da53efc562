"""Session helpers: the shared working folder and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``; every executor must be able to
    read it, so a machine-local folder is never substituted here.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, lineage cut.

    Later reads of the result scan the checkpoint instead of recomputing it, and
    a lost executor never sends the work back to the raw inputs.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the working folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"
