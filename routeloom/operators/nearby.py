"""Exact nearest-neighbour search between stops, using a grid that subdivides dense cells."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.columns import filled
from routeloom.functions.geo import (
    to_cartesian,
    haversine_distance_m,
    is_valid_coordinate,
)
from routeloom.model import Feed
from routeloom.operators.coverage import served_stop_ids
from routeloom.operators.normalize import build_network
from routeloom.scale.batches import union_all
from routeloom.scale.skew import salted_join
from routeloom.scale.workspace import materialize, materialize_measured

# Cells with more distinct positions than this are subdivided by the split factor along each axis.
POSITIONS_PER_CELL = 128
CELL_SPLIT_FACTOR = 4

# Floating-point tolerance in metres, and the cell size at which subdivision stops.
RESOLUTION_M = 1e-6

_AXES = ("x", "y", "z")


def nearest_served_stop(feed: Feed, radius_m: float = 500.0) -> DataFrame:
    """Find the nearest served stop within ``radius_m`` of each unserved stop with coordinates.

    If a stop has multiple positions, all are considered. Ties are broken by the smallest id.
    """
    if radius_m <= 0:
        raise ValueError("the radius must be positive")
    lat, lon = F.col("stop_lat"), F.col("stop_lon")
    positions = feed.stops.where(filled("stop_id")).select("stop_id", lat, lon)
    valid_positions = positions.where(is_valid_coordinate(lat, lon))
    served_ids = (
        served_stop_ids(build_network(feed))
        .toDF("stop_id")
        .withColumn("served", F.lit(True))
    )
    stops = materialize(salted_join(valid_positions, served_ids, "stop_id", "left"))

    unserved_stops = stops.where(~filled("served")).drop("served").distinct()
    targets = (
        stops.where(filled("served"))
        .groupBy(lat, lon)
        .agg(F.min("stop_id").alias("stop_id"))
    )
    coords = to_cartesian(lat, lon)
    candidates = _find_candidate_pairs(
        unserved_stops.withColumns(coords), targets.withColumns(coords), radius_m
    )
    distance = haversine_distance_m(
        lat, lon, F.col("target.stop_lat"), F.col("target.stop_lon")
    )
    nearest = (
        candidates.select(
            "stop_id", distance.alias("distance_m"), F.col("target.stop_id").alias("to")
        )
        .where(F.col("distance_m") <= radius_m)
        .groupBy("stop_id")
        .agg(F.min(F.struct("distance_m", "to")).alias("best"))
    )
    return (
        unserved_stops.select("stop_id")
        .distinct()
        .join(nearest, "stop_id", "left")
        .select("stop_id", F.col("best.to").alias("nearest_stop_id"), "best.distance_m")
    )


def _find_candidate_pairs(
    query_points: DataFrame, targets: DataFrame, radius_m: float
) -> DataFrame:
    """Pair each query point with a few ``target`` structs, including its nearest in the radius."""
    search_radius = radius_m + RESOLUTION_M
    size = 2 * radius_m
    probes = query_points
    for axis in _AXES:
        cell_range = F.sequence(
            *(
                F.floor((F.col(axis) + offset) / size)
                for offset in (-search_radius, search_radius)
            )
        )
        probes = probes.withColumn(f"cell_{axis}", F.explode(cell_range))
    cell = F.struct(*(F.col(f"cell_{axis}").alias(axis) for axis in _AXES))
    probes = probes.select(*query_points.columns, cell.alias("cell"))
    targets = targets.withColumn("cell", _grid_cell(size))

    candidate_dfs = []
    while size > RESOLUTION_M:
        cell_counts = targets.groupBy("cell").count()
        dense_cells, num_dense_cells = materialize_measured(
            cell_counts.where(F.col("count") > POSITIONS_PER_CELL), F.count("*")
        )
        if not num_dense_cells:
            break
        candidate_dfs.append(
            _join_on_cell(
                probes, salted_join(targets, dense_cells, "cell", "left_anti")
            )
        )
        size /= CELL_SPLIT_FACTOR
        dense_targets = salted_join(targets, dense_cells, "cell", "left_semi")
        dense_targets = materialize(dense_targets.withColumn("part", _grid_cell(size)))
        probes = materialize(_refine_probe_cells(probes, dense_targets, search_radius))
        targets = dense_targets.drop("cell").withColumnRenamed("part", "cell")
    return union_all([*candidate_dfs, _join_on_cell(probes, targets)])


def _refine_probe_cells(
    probes: DataFrame, targets: DataFrame, search_radius: float
) -> DataFrame:
    """Reassign probes from dense cells to the subcells that could contain the nearest target.

    A subcell is pruned if the minimum distance to its bounding box exceeds the maximum distance to
    another subcell's bounding box.
    """
    bounding_boxes = targets.groupBy("cell", "part").agg(
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )
    edge_offsets = [
        (F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}"))
        for axis in _AXES
    ]
    min_distance = _euclidean_norm(
        F.greatest(below, above, F.lit(0.0)) for below, above in edge_offsets
    )
    max_distance = _euclidean_norm(
        F.least(below, above) for below, above in edge_offsets
    )
    point_window = Window.partitionBy("stop_id", "stop_lat", "stop_lon")
    return (
        salted_join(probes, bounding_boxes, "cell")
        .where(min_distance <= search_radius)
        .withColumn("bound", F.min(max_distance).over(point_window) + RESOLUTION_M)
        .where(min_distance <= F.col("bound"))
        .withColumn("cell", F.col("part"))
        .select(*probes.columns)
    )


def _join_on_cell(probes: DataFrame, targets: DataFrame) -> DataFrame:
    target = F.struct("stop_id", "stop_lat", "stop_lon").alias("target")
    return salted_join(probes, targets.select("cell", target), "cell")


def _grid_cell(size: float) -> Column:
    return F.struct(*(F.floor(F.col(axis) / size).alias(axis) for axis in _AXES))


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))
