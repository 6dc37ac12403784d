"""Scratch space that outlives any executor: the shared folder named by `spark.checkpoint.dir`."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it if needed. Only local mode may fall back to a temp dir."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyflow-"))
    return configured_dir or sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/tallyflow/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly evaluate `df` and truncate its lineage with a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back to truncate its lineage.

    This costs slightly more than `checkpoint`, but enables column pruning and gives Spark accurate size
    statistics. A checkpoint retains the size estimate, which blows up in iterative self-joins.
    """
    path = new_folder(df.sparkSession, "scratch")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
