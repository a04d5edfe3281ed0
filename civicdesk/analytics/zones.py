"""Spatial demand analysis across commune boundaries: hotspot detection and depot placement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    desc_nulls_last,
    floor,
)

from civicdesk.functions.geo import is_located
from civicdesk.functions.status import is_open
from civicdesk.operators.centres import update_centroids, squared_distances
from civicdesk.operators.components import connected_components
from civicdesk.operators.skew import salted_join
from civicdesk.session import create_literal_df
from civicdesk.sources.scratch import materialize

COORDINATE_COLUMNS = ("latitude", "longitude")


def hotspot_zones(
    clean_df: DataFrame, cells_per_degree: int = 100, density_factor: int = 2
) -> DataFrame:
    """Group adjacent dense grid cells into zones using connected components.

    A cell is dense if its request count is at least ``density_factor`` times the mean of the non-empty cells.
    Each zone is identified by its southernmost, then westernmost, cell.
    """
    # Cell ids are in row-major order. Padding columns keep the east and west edges from being adjacent.
    width = 360 * cells_per_degree + 3
    y_offset = 90 * cells_per_degree
    x_offset = 180 * cells_per_degree + 1
    cells_df = materialize(
        clean_df.filter(is_located())
        .groupBy(
            floor(col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
            floor(col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
        )
        .agg(count("*").alias("n_requests"))
    )
    n_cells, n_located = cells_df.selectExpr(
        "greatest(count(*), 1)", "coalesce(sum(n_requests), 0)"
    ).first()
    min_requests = -(-density_factor * n_located // n_cells)
    dense_df = cells_df.filter(col("n_requests") >= min_requests).selectExpr(
        "*", f"bigint(cell_y + {y_offset}) * {width} + cell_x + {x_offset} as node"
    )
    neighbors_sql = ", ".join(
        f"node + {offset}" for offset in (1, width - 1, width, width + 1)
    )
    edges_df = dense_df.selectExpr(
        "node as a", f"explode(array({neighbors_sql})) as b"
    ).join(dense_df.selectExpr("node as b"), "b", "left_semi")
    labeled_df = materialize(
        dense_df.join(connected_components(edges_df), "node", "left").withColumn(
            "zone", coalesce("component", "node")
        )
    )
    zones_df = labeled_df.groupBy("zone").agg(
        count("*").alias("zone_cells"), F.sum("n_requests").alias("zone_requests")
    )
    return salted_join(labeled_df, zones_df, ["zone"], ["node"]).selectExpr(
        "cell_y",
        "cell_x",
        "n_requests",
        f"int(zone div {width} - {y_offset}) as zone_y",
        f"int(pmod(zone, {width}) - {x_offset}) as zone_x",
        "zone_cells",
        "zone_requests",
    )


def place_crew_depots(
    clean_df: DataFrame,
    registry_df: DataFrame,
    n_depots: int = 12,
    n_iterations: int = 10,
    radius_degrees: float = 3.0,
) -> DataFrame:
    """Choose depot locations by running k-means on open requests, seeded with the most populous communes.

    Requests more than ``radius_degrees`` from every seed are assumed to have bad coordinates and are excluded.
    """
    schema = "depot_id bigint, latitude double, longitude double, n_requests bigint"
    largest_df = (
        registry_df.filter(is_located())
        .orderBy(desc_nulls_last("population"), "commune_id")
        .limit(n_depots)
    )
    seeds = sorted(largest_df.select("commune_id", *COORDINATE_COLUMNS).collect())
    if not seeds:
        return create_literal_df(clean_df.sparkSession, [], schema)

    centroids, sizes = [seed[1:] for seed in seeds], [0] * len(seeds)
    within_radius = (
        array_min(squared_distances(COORDINATE_COLUMNS, centroids)) <= radius_degrees**2
    )
    points_df = materialize(
        clean_df.filter(is_open() & is_located() & within_radius).select(
            *COORDINATE_COLUMNS
        )
    )
    for _ in range(n_iterations):
        centroids, sizes = update_centroids(points_df, COORDINATE_COLUMNS, centroids)
    depots = [
        (seed.commune_id, *centroid, size)
        for seed, centroid, size in zip(seeds, centroids, sizes, strict=True)
    ]
    return create_literal_df(clean_df.sparkSession, depots, schema)
