"""Input table schemas and readers."""

from pyspark.sql import DataFrame, SparkSession

from tallyflow.sources.folders import path_exists

SCHEMAS = {
    "click_lines": (
        "msg_offset BIGINT, msg_partition INT, arrival_ts TIMESTAMP_NTZ, value STRING, msg_error STRING"
    ),
    "click_store": (
        "click_id STRING, click_data STRUCT<user_id: STRING, timestamp: STRING, url: STRING>, "
        "geo_data STRUCT<country: STRING, city: STRING>, "
        "user_agent_data STRUCT<browser: STRING, os: STRING, device: STRING>"
    ),
    "page_views": "url STRING, country STRING, user_id STRING, time_spent DOUBLE",
    "click_history": "click_no BIGINT, user_id STRING, url STRING, ts TIMESTAMP_NTZ",
    "meters": (
        "container_id BIGINT, container_name STRING, route STRING, location STRING, meter_function STRING, "
        "lat DOUBLE, long DOUBLE, well_id BIGINT, differential_pressure BIGINT, static_pressure BIGINT, "
        "flow_rate BIGINT, flow_today BIGINT, flow_yesterday BIGINT"
    ),
    "wells": (
        "container_id BIGINT, name STRING, lat DOUBLE, long DOUBLE, "
        "casing_pressure BIGINT, tubing_pressure BIGINT"
    ),
    "point_history": "point_id BIGINT, capture_date TIMESTAMP_NTZ, value DOUBLE",
    "load_audit": "start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ",
}
TABLES = (*SCHEMAS, "meter_series")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`.

    The schema is inferred if none is declared. This applies to `meter_series`, whose schema evolves as
    calculations are added, so loads must see the columns that are actually stored.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from `data_dir`."""
    return [read_table(spark, data_dir, name) for name in names]


def register_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the tables found in `data_dir` as temporary views and return their names."""
    names = [name for name in TABLES if path_exists(spark, table_path(data_dir, name))]
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names
