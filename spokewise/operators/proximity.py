"""Spatial joins that use grid cells as join keys to avoid comparing all pairs in a group.

Points are rows with a `latitude` and a `longitude`. Only points in the same `group` are compared.
Cells are cubes in Earth-centred Cartesian space. Distances are in whole metres.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from spokewise.functions.geo import EARTH_RADIUS_M, to_cartesian, distance_m
from spokewise.operators.graphs import ROWS_PER_TASK, connected_components

AXES = ("x", "y", "z")
CELL = tuple(f"cell_{axis}" for axis in AXES)
POSITION = ("latitude", "longitude")

FINEST_CELL_M = 4

# Three cell indices fit in one bigint as long as cells are over six metres wide.
_BITS_PER_AXIS = 21
_MIN_LINK_RADIUS_M = 11


def _with_cartesian_coords(points: DataFrame) -> DataFrame:
    return points.withColumns(to_cartesian())


def _pack_join_side(
    df: DataFrame, keys: Sequence[str], struct_name: str, columns: Sequence[str]
) -> DataFrame:
    """Select the join keys and pack `columns` into a struct to avoid name collisions."""
    return df.select(*keys, struct(*columns).alias(struct_name))


def _with_grid_cell(points: DataFrame, cell_size: float | str) -> DataFrame:
    return points.withColumns(
        {f"cell_{a}": expr(f"floor({a} / {cell_size})") for a in AXES}
    )


def _explode_to_nearby_cells(
    points: DataFrame, radius: float | str, cell_size: float | str
) -> DataFrame:
    """Replicate each point to every cell that is at least partly within `radius` on all axes."""
    for a in AXES:
        indices = f"sequence(floor(({a} - {radius}) / {cell_size}), floor(({a} + {radius}) / {cell_size}))"
        points = points.withColumn(f"cell_{a}", explode(expr(indices)))
    return points


def _explode_by_cell_size(points: DataFrame, cell_sizes: Sequence[float]) -> DataFrame:
    return _with_grid_cell(
        points.withColumn("side", explode(lit(list(cell_sizes)))), "side"
    )


def _distance_between(left_col: str, right_col: str) -> Column:
    return distance_m(col(left_col), col(right_col))


def find_pairs_within_radius(
    left: DataFrame, right: DataFrame, group: Sequence[str], radius: int
) -> DataFrame:
    """Return all pairs within `radius`: group columns, structs `one` and `other`, and `distance_m`."""
    search_radius = radius + 1
    join_keys = [*group, *CELL]
    probes = _explode_to_nearby_cells(
        _with_cartesian_coords(left), search_radius, 2 * search_radius
    )
    targets = _with_grid_cell(_with_cartesian_coords(right), 2 * search_radius)
    return (
        _pack_join_side(probes, join_keys, "one", left.columns)
        .join(_pack_join_side(targets, join_keys, "other", right.columns), join_keys)
        .select(
            *group,
            "one",
            "other",
            _distance_between("one", "other").alias("distance_m"),
        )
        .filter(col("distance_m") <= radius)
    )


def estimate_candidate_pairs(
    left: DataFrame, right: DataFrame, group: Sequence[str], radii: Sequence[int]
) -> dict[int, float]:
    """Count the pairs `find_pairs_within_radius` would compare at each radius, using its grid."""
    radius = explode(lit(list(radii)))
    search_radius = "(radius + 1)"
    cell_size = "(2 * (radius + 1))"
    cell_keys = ["radius", *group, *CELL]
    probes = _explode_to_nearby_cells(
        _with_cartesian_coords(left).withColumn("radius", radius),
        search_radius,
        cell_size,
    )
    targets = _with_grid_cell(
        _with_cartesian_coords(right).withColumn("radius", radius), cell_size
    )
    combined = probes.withColumn("is_left", lit(True)).unionByName(
        targets, allowMissingColumns=True
    )
    pair_count = expr("double(count(is_left)) * count_if(is_left IS NULL) AS pairs")
    counts = dict(
        combined.groupBy(*cell_keys)
        .agg(pair_count)
        .groupBy("radius")
        .sum("pairs")
        .collect()
    )
    return {radius: counts.get(radius, 0) for radius in radii}


def with_nearest(
    queries: DataFrame,
    candidates: DataFrame,
    group: Sequence[str],
    key: str,
    radius: int,
) -> DataFrame:
    """Add the closest candidate with a different `key` as the struct `nearest`, with `distance_m`.

    Ties go to the smallest key, and both columns are null if no candidate is within `radius`.

    Searching the full radius would compare nearly all points in a dense area. Instead, two candidates
    are sampled per cell at several grid resolutions. The closest sample in a query point's own cells
    bounds its search radius, and the search runs on the finest grid whose cell size covers that bound.
    """
    cell_sizes = [radius + 1.0]
    while cell_sizes[0] / 4 >= FINEST_CELL_M:
        cell_sizes.insert(0, cell_sizes[0] / 4)

    # Among co-located candidates only the smallest key can match, or the second if the first is the query.
    rank = row_number().over(Window.partitionBy(*group, *POSITION).orderBy(key))
    pruned = candidates.withColumn("_place", rank).filter("_place <= 2").drop("_place")
    join_keys = [*group, "side", *CELL]
    point_cols = [key, *POSITION]
    targets = _pack_join_side(
        _explode_by_cell_size(_with_cartesian_coords(pruned), cell_sizes),
        join_keys,
        "nearest",
        candidates.columns,
    )
    samples = targets.groupBy(*join_keys).agg(
        min_by("nearest", f"nearest.{key}").alias("first"),
        max_by("nearest", f"nearest.{key}").alias("last"),
    )

    def distance_to(candidate_col: str) -> Column:
        has_different_key = col(key) != col(f"{candidate_col}.{key}")
        return when(
            has_different_key, distance_m(struct(*POSITION), col(candidate_col))
        )

    query_points = _with_cartesian_coords(queries.select(*group, *point_cols))
    upper_bound = least(distance_to("first"), distance_to("last"), lit(radius))
    bounded_queries = (
        _explode_by_cell_size(query_points, cell_sizes)
        .join(samples, join_keys, "left")
        .groupBy(*query_points.columns)
        .agg((F.min(upper_bound) + 1).alias("reach"))
        .withColumn("side", coalesce(*(when(col("reach") <= s, s) for s in cell_sizes)))
    )
    best_match = F.min(struct("distance_m", f"nearest.{key}", "nearest"))
    matches = (
        _explode_to_nearby_cells(bounded_queries, "reach", "side")
        .join(targets, join_keys)
        .withColumn("distance_m", distance_to("nearest"))
        .filter("distance_m < reach")
        .groupBy(key)
        .agg(best_match.alias("best"))
    )
    return queries.join(
        matches.select(key, "best.nearest", "best.distance_m"), key, "left"
    )


def with_spatial_component(
    points: DataFrame,
    group: Sequence[str],
    radius: int,
    edges_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a `component` id shared by points in a group that are connected by hops of up to `radius`.

    Cells are small enough that all points in a cell are connected without being compared. A semi
    join connects two cells on the first pair it finds within the radius. The cell graph therefore
    has bounded degree, regardless of point density.
    """
    if radius < _MIN_LINK_RADIUS_M:
        raise ValueError(f"the radius must be at least {_MIN_LINK_RADIUS_M} metres")
    cell_size = radius / math.sqrt(3)
    search_radius = radius + 1
    cell_id = expr(
        " + ".join(
            f"shiftleft({name}, {i * _BITS_PER_AXIS})" for i, name in enumerate(CELL)
        )
    )

    def with_cell_id(df: DataFrame) -> DataFrame:
        return _with_grid_cell(_with_cartesian_coords(df), cell_size).withColumn(
            "node", cell_id
        )

    # A point is at most half the radius from its cell's centre, and lies on the Earth's surface.
    centre = {axis: f"(cell_{axis} + 0.5d) * {cell_size}" for axis in AXES}
    point_dist_sq = " + ".join(f"pow({centre[axis]} - {axis}, 2)" for axis in AXES)
    origin_dist_sq = " + ".join(f"pow({centre[axis]}, 2)" for axis in AXES)
    is_candidate_cell = (
        f"sqrt({point_dist_sq}) <= {1.5 * search_radius}"
        f" AND abs(sqrt({origin_dist_sq}) - {EARTH_RADIUS_M}) <= {search_radius / 2}"
    )

    location_cols = [*group, *POSITION]
    locations = with_cell_id(points.select(*location_cols).distinct())
    probes = (
        _explode_to_nearby_cells(locations, search_radius, cell_size)
        .withColumns({"one": col("node"), "other": cell_id})
        .filter(f"one < other AND {is_candidate_cell}")
    )
    cell_conditions = [
        expr("other = node"),
        *(expr(f"{name} = there.{name}") for name in group),
    ]
    edges = _pack_join_side(probes, [*group, "one", "other"], "here", POSITION).join(
        _pack_join_side(locations, ["node"], "there", location_cols),
        [*cell_conditions, _distance_between("here", "there") <= radius],
        "left_semi",
    )

    components = connected_components(
        edges.drop("here").distinct(), group, edges_per_task
    )
    return (
        with_cell_id(points)
        .join(components, [*group, "node"], "left")
        .select(*points.columns, coalesce("component", "node").alias("component"))
    )
