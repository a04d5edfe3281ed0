"""A single k-means iteration over numeric SQL expressions. Only the centroids are collected to the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, array_position, count, expr

Centroid = tuple[float, ...]


def squared_distances(columns: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    """Return an array of the squared Euclidean distances from a row to each centroid."""

    def build_distance_sql(centroid: Centroid) -> str:
        diffs = [
            f"({column} - ({value!r}D))"
            for column, value in zip(columns, centroid, strict=True)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def nearest_centroid(columns: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    """Return the index of a row's nearest centroid, breaking ties by lowest index."""
    distances = squared_distances(columns, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def update_centroids(
    points: DataFrame, columns: Sequence[str], centroids: Sequence[Centroid]
) -> tuple[list[Centroid], list[int]]:
    """Return the centroids recomputed as cluster means, and the cluster sizes. Empty clusters keep their centroid."""
    clusters = points.groupBy(nearest_centroid(columns, centroids).alias("centre"))
    updated = list(centroids)
    cluster_sizes = [0] * len(centroids)
    means = [expr(f"avg({column})") for column in columns]
    for cluster_id, size, *mean in clusters.agg(count("*"), *means).collect():
        updated[cluster_id], cluster_sizes[cluster_id] = tuple(mean), size
    return updated, cluster_sizes
