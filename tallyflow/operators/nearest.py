"""Exact geospatial nearest-neighbour search that avoids comparing all nearby pairs."""

from collections.abc import Iterator
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sqrt,
    struct,
)

from tallyflow.functions.geo import cartesian_km, great_circle_km
from tallyflow.operators.skew import HotKeys
from tallyflow.workspace import checkpoint, materialize

_AXES = ("x", "y", "z")
_SUBDIVISION = 4

# Coordinate rounding error is far below this tolerance, so pruning never drops a tied candidate.
_RESOLUTION_KM = 1e-9


def find_nearest_sites(
    probes: DataFrame, sites: DataFrame, radius_km: float, cell_capacity: int = 64
) -> DataFrame:
    """Match each `(probe_id, lat, long)` row to the nearest `(site_id, lat, long)` within the radius, if any.

    Returns `probe_id`, `site_id` and `distance_km`. Ties are broken by the smallest `site_id`.

    Space is partitioned into cubic cells, and each probe starts with the eight that cover its search radius. It is
    compared with a cell's sites only if there are at most `cell_capacity` of them. Denser cells are subdivided, and
    the probe searches only the subcells that could contain a site closer than its best candidate so far.
    """
    distinct_sites = sites.groupBy("lat", "long").agg(F.min("site_id").alias("site_id"))
    candidates_by_level = _generate_candidate_pairs(
        _to_cartesian(probes, "probe"),
        _to_cartesian(distinct_sites, "site"),
        radius_km,
        cell_capacity,
    )
    distance = great_circle_km("probe.lat", "probe.long", "site.lat", "site.long")
    return (
        reduce(DataFrame.union, candidates_by_level)
        .select("probe.probe_id", "site.site_id", distance.alias("distance_km"))
        .filter(col("distance_km") <= radius_km)
        .groupBy("probe_id")
        .agg(F.min(struct("distance_km", "site_id")).alias("closest"))
        .select("probe_id", "closest.site_id", "closest.distance_km")
    )


def _generate_candidate_pairs(
    probes: DataFrame, sites: DataFrame, radius_km: float, cell_capacity: int
) -> Iterator[DataFrame]:
    """Yield candidate `(probe, site)` pairs for each grid level. A probe searches the cells in its `region`s."""
    cell_size = 2.0 * radius_km
    sites = materialize(
        sites.withColumns(
            {"region": _grid_cell(cell_size), "cell": _grid_cell(cell_size)}
        )
    )
    frontier = probes.withColumn("bound", lit(cell_size / 2)).withColumn(
        "region", explode(_neighbouring_cells(cell_size))
    )
    max_pairs = probes.count() * cell_capacity

    def skew_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        return HotKeys.find(left, [key], lit(cell_capacity), max_pairs).join(
            left, right
        )

    while True:
        cell_stats = checkpoint(_compute_cell_stats(sites))
        probe_cells = checkpoint(
            _prune_cells(skew_join(frontier, cell_stats, "region"))
        )
        needs_split = (col("sites") > cell_capacity) & lit(cell_size > _RESOLUTION_KM)
        yield skew_join(probe_cells.filter(~needs_split), sites, "cell").select(
            "probe", "site"
        )
        if probe_cells.filter(needs_split).isEmpty():
            return
        cell_size /= _SUBDIVISION
        frontier = probe_cells.filter(needs_split).select(
            "probe", "bound", col("cell").alias("region")
        )
        dense_cell_sites = sites.join(
            cell_stats.filter(needs_split), "cell", "left_semi"
        )
        sites = materialize(
            dense_cell_sites.withColumns(
                {"region": col("cell"), "cell": _grid_cell(cell_size)}
            )
        )


def _to_cartesian(df: DataFrame, output_col: str) -> DataFrame:
    coordinates = (
        value.alias(axis)
        for axis, value in zip(_AXES, cartesian_km("lat", "long"), strict=True)
    )
    return df.select(struct(*df.columns, *coordinates).alias(output_col))


def _grid_cell(cell_size: float) -> Column:
    return struct(*(floor(col("site")[axis] / cell_size).alias(axis) for axis in _AXES))


def _neighbouring_cells(cell_size: float) -> Column:
    axis_indices = (
        [
            (floor(col("probe")[axis] / cell_size - 0.5) + offset).alias(axis)
            for offset in (0, 1)
        ]
        for axis in _AXES
    )
    return array(*(struct(*cell) for cell in product(*axis_indices)))


def _compute_cell_stats(sites: DataFrame) -> DataFrame:
    """Compute each cell's site count, the bounding box of its sites, and a representative site (`witness`)."""
    return sites.groupBy("region", "cell").agg(
        count("*").alias("sites"),
        struct(*(F.min(col("site")[axis]).alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(col("site")[axis]).alias(axis) for axis in _AXES)).alias("high"),
        min_by("site", "site.site_id").alias("witness"),
    )


def _prune_cells(probe_cells: DataFrame) -> DataFrame:
    """Tighten each probe's distance bound to its nearest `witness`; drop cells whose bounding box is beyond it."""
    probe, witness, low, high = map(col, ("probe", "witness", "low", "high"))
    witness_distance = _euclidean_norm(probe[axis] - witness[axis] for axis in _AXES)
    box_distance = _euclidean_norm(
        greatest(low[axis] - probe[axis], probe[axis] - high[axis], lit(0.0))
        for axis in _AXES
    )
    return (
        probe_cells.select(
            "probe",
            "cell",
            "sites",
            least("bound", witness_distance).alias("bound"),
            box_distance.alias("to_box"),
        )
        .withColumn("bound", F.min("bound").over(Window.partitionBy("probe.probe_id")))
        .filter(col("to_box") <= col("bound") + _RESOLUTION_KM)
        .drop("to_box")
    )


def _euclidean_norm(offsets: Iterator[Column]) -> Column:
    return sqrt(sum(offset * offset for offset in offsets))
