"""Cluster communes into segments by their mix of requested services."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, desc, max_by, sqrt, when

from civicdesk.operators.centres import (
    Centroid,
    update_centroids,
    nearest_centroid,
    squared_distances,
)
from civicdesk.operators.clean import require_fields
from civicdesk.sources.scratch import materialize

_CONVERGENCE_TOLERANCE = 1e-9


def compute_service_shares(
    clean: DataFrame, n_services: int, min_requests: int
) -> DataFrame:
    """Compute the shares of the top ``n_services`` services in each commune with at least ``min_requests`` requests."""
    counts = materialize(
        clean.groupBy("commune", "type_service").agg(count("*").alias("n"))
    )
    ranked_services = (
        counts.groupBy("type_service")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "type_service")
    )
    shares = [
        F.sum(when(col("type_service") == service, col("n")).otherwise(0)) / F.sum("n")
        for service, _ in ranked_services.take(n_services)
    ]
    return (
        require_fields(counts, ["commune"])
        .groupBy("commune")
        .agg(
            F.sum("n").alias("n_requests"),
            array(*shares).cast("array<double>").alias("service_mix"),
        )
        .filter(col("n_requests") >= min_requests)
    )


def _run_kmeans(
    service_shares: DataFrame,
    feature_exprs: list[str],
    centroids: list[Centroid],
    k: int,
) -> list[Centroid]:
    """Iterate k-means until there are ``k`` non-empty clusters and their centroids have converged.

    A missing or empty cluster is reseeded at the point farthest from its nearest centroid. Every iteration reduces
    the total squared distance, so the loop terminates. Already converged centroids return after one iteration.
    """
    while True:
        updated, cluster_sizes = update_centroids(
            service_shares, feature_exprs, centroids
        )
        non_empty = [
            centroid
            for centroid, size in zip(updated, cluster_sizes, strict=True)
            if size
        ]
        if len(non_empty) < k:
            farthest_point = service_shares.agg(
                max_by(
                    "service_mix",
                    array_min(squared_distances(feature_exprs, non_empty)),
                )
            ).first()[0]
            non_empty.append(tuple(farthest_point))
        elif max(map(math.dist, centroids, updated)) <= _CONVERGENCE_TOLERANCE:
            return centroids
        centroids = non_empty


def segment_communes(
    clean: DataFrame, n_segments: int = 5, n_services: int = 10, min_requests: int = 20
) -> DataFrame:
    """Return each commune's service mix, its k-means ``segment`` and its ``distance`` to that segment's centroid."""
    service_shares = materialize(
        compute_service_shares(clean, n_services, min_requests)
    )
    centroids = [
        tuple(mix)
        for (mix,) in service_shares.select("service_mix")
        .distinct()
        .take(n_segments + 1)
    ]
    if not centroids:
        return service_shares.selectExpr("*", "0 as segment", "0D as distance")
    k = min(n_segments, len(centroids))
    if 1 < k < len(centroids):
        vectors = service_shares.select(
            array_to_vector(col("service_mix")).alias("features")
        )
        model = KMeans(k=k, maxIter=200, tol=_CONVERGENCE_TOLERANCE, seed=0).fit(
            vectors
        )
        centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]

    feature_exprs = [f"service_mix[{n}]" for n in range(len(centroids[0]))]
    centroids = _run_kmeans(service_shares, feature_exprs, sorted(centroids[:k]), k)
    distance = sqrt(array_min(squared_distances(feature_exprs, centroids)))
    return service_shares.withColumns(
        {"segment": nearest_centroid(feature_exprs, centroids), "distance": distance}
    )
