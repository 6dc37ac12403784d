"""Streaming deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update output mode.

    Streaming `dropDuplicates` shuffles every duplicate of a row to one task, whereas an aggregation combines
    them map-side. The aggregation re-emits a row that recurs in a later batch, but its min and max batch
    timestamps then differ, so it is filtered out. Spark reuses the batch timestamp when it retries a batch.
    """
    with_batch_time = df.withColumn("_batch_time", current_timestamp())
    aggregated = with_batch_time.groupBy(*df.columns).agg(
        F.min("_batch_time").alias("_first"), F.max("_batch_time").alias("_last")
    )
    return aggregated.filter("_first = _last").select(*df.columns)
