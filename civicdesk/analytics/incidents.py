"""Cluster requests into incidents by service and proximity in space and time.

Pairwise comparison of nearby requests would be quadratic in the dense areas where incidents occur.
Instead, as in grid-based exact DBSCAN (Gan and Tao, 2015), space and time are divided into cells small
enough that all requests in a cell are linked. A single link then connects two neighbouring cells:

* if their bounding boxes are too far apart, the pair is pruned;
* if any of their sample points (``witnesses``) are within range, the cells are linked;
* if none are and the samples cover every point in both cells, the cells are not linked;
* otherwise both cells are halved along every axis and the checks are repeated on the subcells.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exists,
    expr,
    row_number,
    struct,
    unix_seconds,
    xxhash64,
)

from civicdesk.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_km,
    distance_km,
    is_located,
)
from civicdesk.operators.components import label_groups
from civicdesk.operators.skew import salted_join
from civicdesk.sources.scratch import materialize

SAMPLE_POINTS_PER_CELL = 16

# Coordinates are in cell units. The time threshold spans one cell and the distance threshold spans
# this many: just over sqrt(3), so that a cell's diagonal is within the distance threshold.
_SEARCH_RADIUS_CELLS = 1.7325
_AXES = ("t", "x", "y", "z")

# Tile size in cells along each axis. Neighbouring cells are paired by joining on the tile.
_TILE_SHAPE = {"t": 2, "x": 6, "y": 6, "z": 6}

# At this depth a cell is as small as the coordinates' rounding error, so its few points are compared exhaustively.
_MAX_HALVINGS = 36


class _ClusterParams(NamedTuple):
    km: float
    seconds: int
    n_witnesses: int


def _cell_key(depth: int) -> Column:
    indexes = ", ".join(f"floor({axis} * {2**depth}) as {axis}" for axis in _AXES)
    return expr(f"struct(type_service, {indexes})")


def _project_points(clean_df: DataFrame, params: _ClusterParams) -> DataFrame:
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(params.km / (2 * EARTH_RADIUS_KM))
    epoch_seconds = unix_seconds("date_demande")
    grid_coords = [
        epoch_seconds / params.seconds,
        *(km * (_SEARCH_RADIUS_CELLS / chord_km) for km in cartesian_km()),
    ]
    return clean_df.filter(is_located()).select(
        "id",
        "type_service",
        struct("latitude", "longitude", epoch_seconds.alias("second")).alias("spot"),
        *(value.alias(axis) for value, axis in zip(grid_coords, _AXES, strict=True)),
    )


def _summarize_cells(
    points: DataFrame, depth: int, params: _ClusterParams
) -> DataFrame:
    """Return each cell's smallest id (``leader``), bounding box, sample points and whether the sample is complete."""
    cell_points = points.withColumn("cell", _cell_key(depth))
    bounds = [
        expr(f"{bound}({axis}) as {bound}_{axis}")
        for axis in _AXES
        for bound in ("min", "max")
    ]
    sample_window = Window.partitionBy("cell").orderBy(xxhash64("spot"))
    # Take one extra point to detect an incomplete sample. Spark applies this limit before the shuffle.
    samples = (
        cell_points.select("cell", "spot")
        .distinct()
        .withColumn("nth", row_number().over(sample_window))
        .filter(col("nth") <= params.n_witnesses + 1)
        .groupBy("cell")
        .agg(
            collect_list("spot").alias("witnesses"),
            (count("*") <= params.n_witnesses).alias("complete"),
        )
    )
    return materialize(
        cell_points.groupBy("cell")
        .agg(F.min("id").alias("leader"), *bounds)
        .join(samples, "cell")
    )


def _boxes_within_range() -> Column:
    """Check if cells ``a`` and ``b`` could be linked. The tolerance only adds candidates for the exact check."""
    t, x, y, z = (
        f"greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0)"
        for axis in _AXES
    )
    return expr(
        f"{t} <= 1 + 1e-9 and sqrt(pow({x}, 2) + pow({y}, 2) + pow({z}, 2)) <= {_SEARCH_RADIUS_CELLS} + 1e-9"
    )


def _find_neighbouring_cells(cells: DataFrame) -> DataFrame:
    """Find cell pairs ``a, b`` within range. The number of cells per tile is bounded regardless of point density."""
    tile_exprs = [
        f"floor(cell.{axis} / {size}) as {axis}" for axis, size in _TILE_SHAPE.items()
    ]
    left = cells.selectExpr("struct(*) as a", "cell.type_service", *tile_exprs)
    right = cells.selectExpr("struct(*) as b", "cell.type_service")
    for axis, size in _TILE_SHAPE.items():
        # Cells are ordered by time first, so the later cell of a pair only needs to search backwards in time.
        lookback, lookahead = (
            (1.001, 0) if axis == "t" else (_SEARCH_RADIUS_CELLS + 0.001,) * 2
        )
        tiles = f"sequence(floor((b.min_{axis} - {lookback}) / {size}), floor((b.max_{axis} + {lookahead}) / {size}))"
        right = right.selectExpr("*", f"explode({tiles}) as {axis}")
    pairs = (
        left.join(right, ["type_service", *_TILE_SHAPE])
        .filter(_boxes_within_range())
        .filter("a.cell < b.cell")
    )
    return pairs.selectExpr("array(a.leader, b.leader) as origin", "a", "b")


def _classify_cell_pairs(pairs: DataFrame, params: _ClusterParams) -> DataFrame:
    """Compare sample points and return the cell pairs that are ``linked`` or still unresolved."""

    def is_within_range(p: Column, q: Column) -> Column:
        return (F.abs(p["second"] - q["second"]) <= params.seconds) & (
            distance_km(p, q) <= params.km
        )

    is_linked = exists(
        "a.witnesses", lambda p: exists("b.witnesses", lambda q: is_within_range(p, q))
    )
    classified = pairs.withColumn("linked", is_linked).filter(
        "linked or not (a.complete and b.complete)"
    )
    return materialize(
        classified.selectExpr(
            "origin", "a.cell as cell_a", "b.cell as cell_b", "linked"
        )
    )


def _subdivide_cells(
    unresolved: DataFrame, points: DataFrame, depth: int, params: _ClusterParams
) -> tuple[DataFrame, DataFrame]:
    """Split the unresolved cells and return the subcell pairs still within range, plus those cells' points."""
    cells_to_split = unresolved.selectExpr(
        "explode(array(cell_a, cell_b)) as cell"
    ).distinct()
    points = materialize(
        salted_join(
            points.withColumn("cell", _cell_key(depth)),
            cells_to_split,
            ["cell"],
            ["id", "spot"],
        )
    )
    parent_indexes = ", ".join(
        f"shiftright(cell.{axis}, 1) as {axis}" for axis in _AXES
    )
    subcells = _summarize_cells(points, depth + 1, params)
    by_parent = subcells.selectExpr(
        f"struct(cell.type_service, {parent_indexes})", "struct(*)"
    )
    pairs = unresolved.join(by_parent.toDF("cell_a", "a"), "cell_a").join(
        by_parent.toDF("cell_b", "b"), "cell_b"
    )
    return pairs.filter(_boxes_within_range()), points


def _build_cell_edges(
    points: DataFrame, cells: DataFrame, params: _ClusterParams
) -> DataFrame:
    """Build edges ``a, b`` between the ``leader`` ids of cells connected by a linked pair of requests."""
    pairs, links = _find_neighbouring_cells(cells), []
    for depth in range(_MAX_HALVINGS + 1):
        classified = _classify_cell_pairs(pairs, params)
        links.append(classified.filter("linked").select("origin").distinct())
        unresolved = classified.filter("not linked").join(
            links[-1], "origin", "left_anti"
        )
        if unresolved.isEmpty():
            break
        if depth + 1 == _MAX_HALVINGS:
            params = params._replace(n_witnesses=2**31 - 2)
        pairs, points = _subdivide_cells(unresolved, points, depth, params)
    return reduce(DataFrame.union, links).selectExpr("origin[0] as a", "origin[1] as b")


def incident_clusters(
    clean_df: DataFrame,
    max_metres: float = 100,
    max_hours: int = 24,
    n_witnesses: int = SAMPLE_POINTS_PER_CELL,
) -> DataFrame:
    """Label each geolocated request id with its incident id (the cluster's smallest id) and distinct id count.

    Clustering is transitive, so an incident can span more than ``max_metres`` and ``max_hours``.
    ``n_witnesses`` controls the sample size per cell and affects performance only.
    """
    params = _ClusterParams(max_metres / 1000, max_hours * 3600, n_witnesses)
    points = materialize(_project_points(clean_df, params).distinct())
    cells = _summarize_cells(points, 0, params)
    cell_points = points.select("id", "spot", _cell_key(0).alias("cell"))
    points_with_leader = salted_join(
        cell_points, cells.select("cell", "leader"), ["cell"], ["id", "spot"]
    )
    edges = (
        _build_cell_edges(points, cells, params)
        .union(points_with_leader.select("id", "leader"))
        .filter("a != b")
    )
    return label_groups(points.selectExpr("id as node").distinct(), edges).toDF(
        "id", "incident_id", "incident_size"
    )
