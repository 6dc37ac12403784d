"""Mapping of sensor points to meter metrics.

In the `meters` and `wells` tables, a metric column holds a point ID, not a reading.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnotnull, lit
from pyspark.sql.types import NumericType

from tallyflow.operators.joins import fits_broadcast, estimate_row_bytes
from tallyflow.operators.prefilters import as_bloom_source
from tallyflow.operators.sizing import repartition_for_rows
from tallyflow.operators.skew import HotKeys

METER = "container_id"

# The point columns of a meter and of a well.
METER_METRICS = (
    "differential_pressure",
    "static_pressure",
    "flow_rate",
    "flow_today",
    "flow_yesterday",
)
WELL_METRICS = ("casing_pressure", "tubing_pressure")
METRICS = (*METER_METRICS, *WELL_METRICS)

# Descriptive columns that the series inherits from a meter and its well, mapped to their source columns.
_METER_DESCRIPTIONS = {
    "meter_name": "container_name",
    "route": "route",
    "location": "location",
    "meter_function": "meter_function",
    "meters_lat": "lat",
    "meters_long": "long",
}
_WELL_DESCRIPTIONS = {"wells_lat": "lat", "wells_long": "long", "wells_name": "name"}
DESCRIPTIONS = (*_METER_DESCRIPTIONS, *_WELL_DESCRIPTIONS)

# A point map row holds a few IDs and a metric name.
_POINT_MAPPING_BYTES = estimate_row_bytes(6)

# Join fan-out: each owner of a point receives all of its rows, roughly this many for a month of buckets.
_ROWS_PER_POINT_MAPPING = 3_000


def join_wells(meters: DataFrame, wells: DataFrame) -> DataFrame:
    """Build the asset table by left-joining meters to wells, keeping the descriptive and point columns of both."""

    def alias_columns(table: str, column_mapping: dict[str, str]) -> list[Column]:
        return [
            col(f"{table}.{source}").alias(name)
            for name, source in column_mapping.items()
        ]

    joined = meters.alias("meter").join(
        wells.alias("well"), expr("meter.well_id = well.container_id"), "left"
    )
    return joined.select(
        f"meter.{METER}",
        *alias_columns("meter", _METER_DESCRIPTIONS),
        *METER_METRICS,
        *alias_columns("well", _WELL_DESCRIPTIONS),
        *WELL_METRICS,
    )


def get_point_columns(
    assets: DataFrame, descriptions: Sequence[str] = DESCRIPTIONS
) -> list[str]:
    """Return an asset table's metric columns: all except the key and `descriptions`. They must be numeric."""
    fields = [
        field for field in assets.schema if field.name not in (METER, *descriptions)
    ]
    if non_numeric := [
        field.name for field in fields if not isinstance(field.dataType, NumericType)
    ]:
        raise ValueError(
            f"The asset columns {non_numeric} hold no point ids; name them as descriptions, or drop them"
        )
    return [field.name for field in fields]


def unpivot_points(assets: DataFrame, descriptions: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per asset and metric, with the metric name as `operation`. Null point IDs are kept."""
    unpivoted = assets.unpivot(
        [METER, *descriptions],
        get_point_columns(assets, descriptions),
        "operation",
        "point_id",
    )
    return unpivoted.select(
        METER, "operation", col("point_id").try_cast("long"), *descriptions
    )


@dataclass(frozen=True)
class PointMap:
    """Point-to-owner mappings (`uses`) and the strategy for joining them to readings.

    The map grows with the number of meters, so it is broadcast only if `is_small`, which is based on a row count.
    Otherwise it is joined after the readings are aggregated, and a Bloom filter of its points is applied to their scan.
    """

    uses: DataFrame
    metrics: Sequence[str]
    is_small: bool

    @classmethod
    def of_assets(
        cls,
        assets: DataFrame,
        count: int | None = None,
        descriptions: Sequence[str] = DESCRIPTIONS,
    ) -> "PointMap":
        """Build the map for all point columns in `assets`. Pass the row `count` if it is already known."""
        metrics = get_point_columns(assets, descriptions)
        size_bytes = (
            (assets.count() if count is None else count)
            * len(metrics)
            * _POINT_MAPPING_BYTES
        )
        mappings = unpivot_points(assets.select(METER, *metrics)).filter(
            isnotnull("point_id")
        )
        return cls(mappings, metrics, fits_broadcast(assets.sparkSession, size_bytes))

    @classmethod
    def of_meters(cls, meters: DataFrame, wells: DataFrame) -> "PointMap":
        """Build the map for all seven metrics."""
        return cls.of_assets(join_wells(meters, wells), meters.count())

    @classmethod
    def of_metrics(cls, owners: DataFrame, *metrics: str) -> "PointMap":
        """Build the map for the given point columns of the meters or wells table."""
        return cls.of_assets(owners.select(METER, *metrics))

    def with_uses(self, mappings: DataFrame) -> "PointMap":
        """Reuse the join strategy for new `mappings`, which must not exceed the current row count or row width."""
        return replace(self, uses=mappings)

    def prefilter(self, history: DataFrame) -> DataFrame:
        """Drop readings of unmapped points with a broadcast join. Large maps defer this to `in_use` or `label`."""
        return self.in_use(history) if self.is_small else history

    def in_use(self, df: DataFrame) -> DataFrame:
        """Return the rows whose point has an owner."""
        points = self.uses.select("point_id")
        points = (
            broadcast(points)
            if self.is_small
            else as_bloom_source(points.distinct(), "point_id")
        )
        return df.join(points, "point_id", "left_semi")

    def label(self, df: DataFrame, count: int = 0) -> DataFrame:
        """Join aggregated rows to every mapping of their point. Points with very many owners are salted.

        `count` is an optional upper bound on the row count, used to set the partition count of a shuffle join.
        """
        if self.is_small:
            return df.join(broadcast(self.uses), "point_id")
        hot_keys = HotKeys.find(
            self._stored_uses, ["point_id"], lit(_ROWS_PER_POINT_MAPPING)
        )
        replicated = repartition_for_rows(
            hot_keys.copy_per_salt(df), count, *hot_keys.salted_keys
        )
        return (
            hot_keys.salt(self._stored_uses)
            .join(replicated, hot_keys.salted_keys)
            .drop("_salt")
        )

    def label_readings(self, readings: DataFrame, counts: DataFrame) -> DataFrame:
        """Like `label`, for readings that may be skewed by point. `counts` holds each point's maximum row `count`."""
        hot_keys = (
            HotKeys(["point_id"])
            if self.is_small
            else HotKeys.find(counts, ["point_id"], "count")
        )
        non_hot_readings, hot_readings = hot_keys.split(readings)
        labelled = self.label(non_hot_readings)
        return (
            labelled
            if hot_readings is None
            else labelled.unionByName(hot_keys.join(hot_readings, self._stored_uses))
        )

    @cached_property
    def _stored_uses(self) -> DataFrame:
        return as_bloom_source(self.uses, "point_id")
