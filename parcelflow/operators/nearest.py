"""An exact geospatial nearest-neighbour join, without a distance limit and without comparing all pairs.

The points of each zone are sorted in Z-order and packed into bounding boxes of ``FANOUT``, and those into larger
boxes, as in a packed R-tree. Probes descend one level per join and prune the boxes that cannot contain their
nearest point, so each probe is compared with a few dozen rows per level, however large or far away the zone is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, row_number, when

from parcelflow.functions.geo import (
    EARTH_RADIUS_KM,
    haversine_km,
    unit_vector,
    km_to_metres,
    z_order,
)
from parcelflow.operators.skew import build_skew_aware_window, join_skewed
from parcelflow.sources.files import materialize

FANOUT = 16

# The zone comes last because a sort is fastest when its first column has high cardinality.
_LOCATION_COLUMNS = ["latitude", "longitude", "zone"]
_AXES = "xyz"

# Points up to a metre farther than the nearest can round to the same distance and then win the tie-break on id.
_TIE_MARGIN = 1.01 / (1000 * EARTH_RADIUS_KM)


def nearest_join(probes: DataFrame, points: DataFrame, point_id: str) -> DataFrame:
    """Add to each probe the ``point_id`` and ``distance_m`` of the nearest point in its zone, or nulls.

    Both sides have ``zone``, ``latitude`` and ``longitude``. Distances are compared in whole metres, and ties
    go to the smallest id; ``rival`` is the next id at another equidistant location, if any. Both sides are
    deduplicated by location for the search.
    """
    leaves = materialize(_build_leaves(points, point_id))
    last_leaf = leaves.agg(F.max("leaf")).first()[0] or 0
    box_sizes = [FANOUT**level for level in range(1, 16) if FANOUT**level <= last_leaf]

    candidates = (
        probes.select(*_LOCATION_COLUMNS)
        .distinct()
        .withColumns(unit_vector("latitude", "longitude"))
    )
    candidates = candidates.selectExpr("*", "0L AS parent", "2D AS reach")
    for size in reversed(box_sizes):
        candidates = _expand_candidate_boxes(
            candidates, _build_bounding_boxes(leaves, size)
        )
    return join_skewed(
        probes,
        _find_nearest_leaves(candidates, leaves, point_id),
        _LOCATION_COLUMNS,
        "left",
    )


def _build_leaves(points: DataFrame, point_id: str) -> DataFrame:
    """Return the distinct locations of each zone, numbered from 0 in Z-order."""
    locations = points.groupBy(*_LOCATION_COLUMNS).agg(F.min(point_id).alias(point_id))
    with_z_order = materialize(
        locations.withColumn("curve", z_order("latitude", "longitude"))
    )
    numbered = (
        build_skew_aware_window(
            with_z_order, ["zone"], ["curve", "latitude", "longitude"]
        )
        .numbered("place")
        .rows
    )
    return numbered.selectExpr(
        *_LOCATION_COLUMNS, point_id, "place - 1 AS leaf"
    ).withColumns(unit_vector("latitude", "longitude"))


def _build_bounding_boxes(leaves: DataFrame, size: int) -> DataFrame:
    """Compute the bounding box of each run of ``size`` leaves, with the middle leaf as its sample point."""
    centre_offset = f"abs(leaf % {size} - {size / 2 - 0.25}D)"
    bounds = (
        expr(bound)
        for axis in _AXES
        for bound in (
            f"min({axis}) AS low_{axis}",
            f"max({axis}) AS high_{axis}",
            f"min_by({axis}, {centre_offset}) AS sample_{axis}",
        )
    )
    boxes = leaves.groupBy("zone", expr(f"leaf DIV {size} AS box")).agg(*bounds)
    return boxes.selectExpr("*", f"box DIV {FANOUT} AS parent")


def _expand_candidate_boxes(candidates: DataFrame, boxes: DataFrame) -> DataFrame:
    """Replace each candidate box with its children that lie within ``reach``, the shortest distance found so far."""
    box_distance_sq = " + ".join(
        f"pow(greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0), 2)"
        for axis in _AXES
    )
    sample_distance_sq = " + ".join(f"pow(sample_{axis} - {axis}, 2)" for axis in _AXES)
    children = join_skewed(candidates, boxes, ["zone", "parent"]).selectExpr(
        *_LOCATION_COLUMNS,
        *_AXES,
        "box AS parent",
        f"least(reach, sqrt({sample_distance_sq})) AS reach",
        f"sqrt({box_distance_sq}) AS gap",
    )
    within_radius = f"gap <= reach + {_TIE_MARGIN!r}"
    pruned = children.where(within_radius).withColumn(
        "reach", F.min("reach").over(Window.partitionBy(*_LOCATION_COLUMNS))
    )
    return pruned.where(within_radius).drop("gap")


def _find_nearest_leaves(
    candidates: DataFrame, leaves: DataFrame, point_id: str
) -> DataFrame:
    """Find the nearest leaf in each probe location's candidate boxes.

    The exact distance is expensive, so it is only computed for leaves within ``reach``.
    """
    leaf_points = leaves.selectExpr(
        "zone",
        f"leaf DIV {FANOUT} AS parent",
        f"struct({', '.join(leaves.columns)}) AS point",
    )
    point_distance_sq = " + ".join(f"pow(point.{axis} - {axis}, 2)" for axis in _AXES)
    distance_m = km_to_metres(
        haversine_km("latitude", "longitude", "point.latitude", "point.longitude")
    )
    distance_window = Window.partitionBy(*_LOCATION_COLUMNS).orderBy(
        "distance_m", point_id
    )
    is_tied = lead("distance_m").over(distance_window) == col("distance_m")
    next_tied_id = when(is_tied, lead(point_id).over(distance_window))
    return (
        join_skewed(candidates, leaf_points, ["zone", "parent"])
        .where(f"sqrt({point_distance_sq}) <= reach + {_TIE_MARGIN!r}")
        .select(*_LOCATION_COLUMNS, f"point.{point_id}", distance_m.alias("distance_m"))
        .withColumns(
            {"rival": next_tied_id, "place": row_number().over(distance_window)}
        )
        .where("place = 1")
        .drop("place")
    )
