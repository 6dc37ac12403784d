"""Checks on how meters, wells and sensor points are assigned to each other."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from tallyflow.functions.geo import is_valid_position
from tallyflow.operators.graphs import connected_components
from tallyflow.operators.nearest import find_nearest_sites
from tallyflow.operators.skew import HotKeys
from tallyflow.plans.assets.points import (
    METER,
    METER_METRICS,
    METRICS,
    WELL_METRICS,
    join_wells,
)


def check_point_ownership(
    meters: DataFrame, wells: DataFrame, history: DataFrame
) -> DataFrame:
    """Return every point found in the assets or the history, with its reference counts and a `status`.

    A point is `unowned` if no asset references it, `unreachable` if only wells without meters do, `silent` if it
    has no readings, `shared` if it is referenced more than once, and otherwise `ok`.
    """

    def explode_references(
        owners: DataFrame, point_ids: Column, count_col: str
    ) -> DataFrame:
        return owners.select(
            explode(array_compact(point_ids)).alias("point_id"), lit(1).alias(count_col)
        )

    references = [
        explode_references(meters, array(*METER_METRICS), "definitions"),
        explode_references(wells, array(*WELL_METRICS), "definitions"),
        explode_references(
            join_wells(meters, wells), array_distinct(array(*METRICS)), "meters_fed"
        ),
        history.select("point_id", lit(1).alias("readings"), "capture_date"),
    ]
    counts = [
        count(name).alias(name) for name in ("definitions", "meters_fed", "readings")
    ]
    status = (
        when(col("definitions") == 0, "unowned")
        .when(col("meters_fed") == 0, "unreachable")
        .when(col("readings") == 0, "silent")
        .when(col("definitions") > 1, "shared")
        .otherwise("ok")
    )
    by_point = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), references
    ).groupBy("point_id")
    return by_point.agg(
        *counts, F.max("capture_date").alias("last_capture")
    ).withColumn("status", status)


def group_linked_meters(meters: DataFrame, wells: DataFrame) -> DataFrame:
    """Group meters that are transitively connected by shared points or wells, as totals double-count their readings."""
    max_links = meters.count() * len(METRICS)
    known_wells = wells.select(col(METER).alias("well"), *WELL_METRICS)
    assets = meters.join(known_wells, col("well_id") == col("well"), "left")
    links = assets.unpivot(METER, [*METRICS, "well"], "column", "id").filter(
        isnotnull("id")
    )
    links = links.select(METER, (col("column") == "well").alias("is_well"), "id")

    # Linking every meter of a point or well to the lowest meter ID gives the same components as linking all pairs.
    join_keys = ["is_well", "id"]
    min_meter_ids = links.groupBy(*join_keys).agg(F.min(METER).alias("first"))
    edges = (
        HotKeys.find(links, join_keys, at_most=max_links)
        .join(links, min_meter_ids)
        .select(METER, "first")
    )
    components = connected_components(edges).withColumnRenamed("node", METER)

    members = meters.join(components, METER, "left").select(
        METER, coalesce("component", METER).alias("group_id")
    )
    non_root_counts = components.groupBy(col("component").alias("group_id")).count()
    with_counts = HotKeys.find(members, ["group_id"], at_most=max_links).join(
        members, non_root_counts, "left"
    )
    return with_counts.select(
        METER, "group_id", (zeroifnull("count") + 1).alias("group_size")
    )


def find_nearest_wells(
    meters: DataFrame, wells: DataFrame, radius_km: float = 5.0
) -> DataFrame:
    """Find each meter's nearest well within the radius, and flag whether it matches the assigned well."""

    def select_valid_positions(assets: DataFrame, id_alias: str) -> DataFrame:
        return assets.filter(is_valid_position("lat", "long")).select(
            col(METER).alias(id_alias), "lat", "long"
        )

    nearest = find_nearest_sites(
        select_valid_positions(meters, "probe_id"),
        select_valid_positions(wells, "site_id"),
        radius_km,
    )
    joined = meters.select(METER, "well_id").join(
        nearest.toDF(METER, "nearest_well_id", "distance_km"), METER, "left"
    )
    return joined.withColumn(
        "agrees", coalesce(col("well_id") == col("nearest_well_id"), lit(False))
    )
