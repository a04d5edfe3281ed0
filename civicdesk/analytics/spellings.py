"""Normalize and fuzzy match names and statuses that differ by case, accents, whitespace or typos.

Requests are pre-aggregated by spelling, so each distinct spelling is normalized and matched once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    levenshtein,
    lit,
    struct,
    when,
)

from civicdesk.analytics.repairs import locate_missing_communes
from civicdesk.functions.geo import is_located
from civicdesk.functions.status import (
    FOLDED_STATUSES,
    REPORT_STATUSES,
    classify_status,
    is_closed,
    is_open,
)
from civicdesk.functions.text import fold
from civicdesk.operators.clean import get_latest_requests, require_fields
from civicdesk.operators.skew import evaluate_once
from civicdesk.operators.summaries import (
    LOCATION_KEY,
    STATUS_COUNTS,
    add_resolution_rate,
)
from civicdesk.sources.scratch import materialize


def status_vocabulary_audit(clean_df: DataFrame) -> DataFrame:
    """Compare how the summary, commune report and normalized vocabularies classify each status."""
    return (
        clean_df.groupBy("statut")
        .agg(count("*").alias("n_requests"))
        .withColumns(
            {
                "summary_class": classify_status(),
                "report_class": classify_status(vocabulary=REPORT_STATUSES),
                "folded": fold("statut"),
            }
        )
        .withColumn("folded_class", classify_status("folded", FOLDED_STATUSES))
    )


def _counts_by_folded_status() -> list[Column]:
    """Build the total, open and closed counts for rows with a normalized ``statut`` and a request count ``n``."""
    conditions = (
        lit(True),
        is_open(vocabulary=FOLDED_STATUSES),
        is_closed(vocabulary=FOLDED_STATUSES),
    )
    return [
        F.sum(when(condition, col("n")).otherwise(0)).alias(name)
        for condition, name in zip(conditions, STATUS_COUNTS, strict=True)
    ]


def normalized_resolution_stats(clean_df: DataFrame) -> DataFrame:
    """Compute resolution stats by service and commune, using normalized names and statuses.

    Names that are empty after normalization are excluded.
    """
    text_columns = [*LOCATION_KEY, "statut"]
    counts_df = (
        require_fields(clean_df, ["commune"])
        .groupBy(*text_columns)
        .agg(count("*").alias("n"))
        .select(
            "n",
            evaluate_once(
                struct(*(fold(column).alias(column) for column in text_columns))
            ).alias("folded"),
        )
        .select("n", "folded.*")
        .filter("type_service != '' and commune != ''")
        .groupBy(*LOCATION_KEY)
        .agg(*_counts_by_folded_status())
    )
    return add_resolution_rate(counts_df)


def _name_segment(n_segments: int, shift: str) -> Column:
    """Extract segment ``piece_no`` from ``folded``, using the boundaries for ``name_length`` offset by ``shift``."""
    start = f"(name_length * piece_no div {n_segments})"
    end = f"(name_length * (piece_no + 1) div {n_segments})"
    return expr(
        f"if({start} + {shift} >= 0, substr(folded, {start} + {shift} + 1, {end} - {start}), null)"
    )


def _fuzzy_join_names(
    spellings_df: DataFrame,
    names_df: DataFrame,
    max_distance: int,
    join_keys: Sequence[str] = (),
) -> DataFrame:
    """Return ``folded, name, distance`` for pairs within ``max_distance`` edits that match on ``join_keys``.

    If a name is split into ``max_distance + 1`` segments, ``max_distance`` edits leave at least one
    unchanged, and segment i only needs to be probed at shifts of up to i positions (Li et al.,
    Pass-Join, 2011). An equi-join on the segments therefore finds every such pair.
    """
    n_segments = max_distance + 1
    segment_index_expr = f"explode(sequence(0, {max_distance})) as piece_no"
    length_expr = f"explode(sequence(greatest(length(folded) - {max_distance}, 0), length(folded) + {max_distance}))"
    segments_df = names_df.selectExpr(
        "*", "length(folded) as name_length", segment_index_expr
    ).select(
        *join_keys,
        col("folded").alias("name"),
        "name_length",
        "piece_no",
        _name_segment(n_segments, "0").alias("piece"),
    )
    probes_df = (
        spellings_df.selectExpr("*", f"{length_expr} as name_length")
        .selectExpr("*", segment_index_expr)
        .selectExpr("*", "explode(sequence(-piece_no, piece_no)) as shift")
        .withColumn("piece", _name_segment(n_segments, "shift"))
    )
    return (
        probes_df.join(segments_df, [*join_keys, "name_length", "piece_no", "piece"])
        .select(
            *join_keys,
            "folded",
            "name",
            levenshtein("folded", "name", max_distance).alias("distance"),
        )
        .filter("distance >= 0")
        .distinct()
    )


def match_commune_names(
    raw_df: DataFrame, registry_df: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each commune spelling to the closest normalized registry name within ``max_distance`` edits.

    ``n_candidates`` above 1 indicates a tie, which is broken by the smallest commune id.
    """
    spellings_df = materialize(
        require_fields(raw_df, ["commune"])
        .groupBy("commune")
        .agg(count("*").alias("n_rows"))
        .withColumn("folded", fold("commune"))
    )
    names_df = materialize(
        registry_df.select("commune_id", fold("commune").alias("folded"))
        .groupBy("folded")
        .agg(F.min("commune_id").alias("commune_id"), count("*").alias("n_namesakes"))
    )
    best_matches_df = (
        _fuzzy_join_names(
            spellings_df.select("folded").filter("folded != ''").distinct(),
            names_df,
            max_distance,
        )
        .join(names_df.withColumnRenamed("folded", "name"), "name")
        .groupBy("folded", "distance")
        .agg(
            F.min("commune_id").alias("commune_id"),
            F.sum("n_namesakes").alias("n_candidates"),
        )
        .groupBy("folded")
        .agg(F.min(struct("distance", "commune_id", "n_candidates")).alias("best"))
    )
    return spellings_df.join(best_matches_df, "folded", "left").selectExpr(
        "commune",
        "n_rows",
        "best.commune_id",
        "best.distance",
        "int(coalesce(best.n_candidates, 0)) as n_candidates",
    )


def match_district_names(
    clean_df: DataFrame, max_distance: int = 2, min_ratio: int = 5
) -> DataFrame:
    """Find likely typos among the normalized district names of each commune.

    Districts have no registry, so corrections are based on frequency: a candidate must be at least
    ``min_ratio`` times as frequent as the typo. ``meant`` is the closest candidate, with ties broken
    by highest frequency.
    """
    counts_df = materialize(
        require_fields(clean_df, ["commune", "quartier"])
        .groupBy("commune", "quartier")
        .count()
        .select(
            fold("commune").alias("commune"), fold("quartier").alias("folded"), "count"
        )
        .groupBy("commune", "folded")
        .agg(F.sum("count").alias("n_requests"))
    ).filter("commune != '' and folded != ''")
    return (
        _fuzzy_join_names(
            counts_df,
            counts_df.filter(col("n_requests") >= min_ratio),
            max_distance,
            ["commune"],
        )
        .join(counts_df, ["commune", "folded"])
        .join(counts_df.toDF("commune", "name", "n_meant"), ["commune", "name"])
        .filter(f"distance > 0 and n_meant >= {min_ratio} * n_requests")
        .groupBy("commune", col("folded").alias("quartier"), "n_requests")
        .agg(
            expr(
                "min_by(struct(name as meant, n_meant, distance), struct(distance, -n_meant, name)) as best"
            )
        )
        .select("commune", "quartier", "n_requests", "best.*")
    )


def official_commune_stats(clean_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Compute resolution rates per official commune from the latest version of each request.

    A request counts toward ``n_by_name`` if its commune spelling matches the registry, or toward
    ``n_by_position`` if it has no commune but is located near one. Unmatched requests are grouped under
    a null commune, so every request is counted exactly once. Statuses are normalized before comparison.
    """
    latest_df = materialize(
        get_latest_requests(clean_df).select(
            "commune", "statut", "latitude", "longitude"
        )
    )
    by_position_df = (
        locate_missing_communes(latest_df, registry_df, keep=["statut"])
        .groupBy("commune_id", "statut")
        .count()
    )
    by_name_df = (
        latest_df.filter(isnotnull("commune") | ~is_located().eqNullSafe(True))
        .groupBy("commune", "statut")
        .count()
        .join(match_commune_names(latest_df, registry_df), "commune", "left")
    )
    counts_df = (
        by_name_df.selectExpr("commune_id", "statut", "count as n", "true as named")
        .union(by_position_df.selectExpr("*", "false"))
        .withColumn("statut", fold("statut"))
        .groupBy("commune_id")
        .agg(
            expr("sum(if(named and commune_id is not null, n, 0)) as n_by_name"),
            expr(
                "sum(if(not named and commune_id is not null, n, 0)) as n_by_position"
            ),
            *_counts_by_folded_status(),
        )
    )
    names_df = registry_df.select("commune_id", "commune", "region_name")
    return add_resolution_rate(names_df.join(counts_df, "commune_id", "right"))
