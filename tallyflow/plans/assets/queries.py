"""Entry points that run the asset jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyflow.plans.assets import checks
from tallyflow.plans.assets.points import DESCRIPTIONS, join_wells, unpivot_points
from tallyflow.sources.datasets import read_tables


def meter_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every meter with its well, producing the asset table used as input to a load."""
    return join_wells(*read_tables(spark, data_dir, "meters", "wells"))


def asset_point_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sensor point mapped to each of the seven metrics of each meter."""
    return unpivot_points(meter_assets(spark, data_dir), DESCRIPTIONS)


def point_ownership_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the points referenced by assets with those that have readings."""
    return checks.check_point_ownership(
        *read_tables(spark, data_dir, "meters", "wells", "point_history")
    )


def meter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the meters that share wells or points, directly or transitively."""
    return checks.group_linked_meters(*read_tables(spark, data_dir, "meters", "wells"))


def nearest_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's nearest well within 5 km, to suggest or validate an assignment."""
    return checks.find_nearest_wells(*read_tables(spark, data_dir, "meters", "wells"))
