"""Scale shuffle partition counts with the data to keep per-task memory bounded.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition count. In a sort or
a hash table, narrow rows take twenty times their compressed size.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tallyflow.functions.columns import ColumnOrName
from tallyflow.session import session_settings, shuffle_partitions

TASK_ROWS_SETTING = "spark.tallyflow.taskRows"
_DEFAULT_TASK_ROWS = 500_000


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or aggregate."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def estimate_num_tasks(spark: SparkSession, count: int) -> int:
    """Estimate the number of tasks needed for `count` rows, rounded up to a multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(math.ceil(count / get_rows_per_task(spark) / num_cores), 1)


def repartition_for_rows(df: DataFrame, count: int, *keys: ColumnOrName) -> DataFrame:
    """Repartition by `keys`, sized for about `count` rows. Return `df` unchanged if the rows fit in one task."""
    spark = df.sparkSession
    return (
        df.repartition(estimate_num_tasks(spark, count), *keys)
        if count > get_rows_per_task(spark)
        else df
    )


def scaled_shuffle_partitions(
    spark: SparkSession, count: int
) -> AbstractContextManager[None]:
    """Raise the shuffle partition count to suit about `count` rows, for jobs that run within a `with` block.

    Unlike `repartition_for_rows`, this allows map-side aggregation to combine duplicates before the shuffle.
    """
    num_partitions = max(estimate_num_tasks(spark, count), shuffle_partitions(spark))
    overrides = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(
        spark, overrides if count > get_rows_per_task(spark) else {}
    )
