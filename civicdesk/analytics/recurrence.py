"""Recurring problems and service co-occurrence within districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    floor,
    lag,
    row_number,
    sort_array,
    struct,
    trunc,
    unix_seconds,
    when,
)

from civicdesk.functions.dates import utc_date
from civicdesk.operators.clean import require_fields
from civicdesk.operators.skew import salted_join
from civicdesk.sources.scratch import materialize

PROBLEM_KEY_COLUMNS = ("commune", "quartier", "type_service")

# Block size for pairing services, so that a district-week with many services is split across tasks.
SERVICES_PER_BLOCK = 64


def repeat_report_episodes(clean_df: DataFrame, max_gap_hours: int = 48) -> DataFrame:
    """Sessionize each problem's reports on gaps over ``max_gap_hours`` and return the episodes with multiple ids.

    Reports are bucketed into periods the length of the maximum gap. All reports in a period belong to
    the same episode, so only each period's first and last timestamps need sorting, not individual reports.
    """
    gap_seconds = max_gap_hours * 3600
    period_key = [*PROBLEM_KEY_COLUMNS, "period"]
    reports = materialize(
        require_fields(clean_df, ["commune", "quartier"])
        .groupBy(
            *PROBLEM_KEY_COLUMNS,
            floor(unix_seconds("date_demande") / gap_seconds).alias("period"),
            "id",
            "source_donnees",
        )
        .agg(
            F.min("date_demande").alias("first_at"),
            F.max("date_demande").alias("last_at"),
        )
    )
    # These window partitions have one row per period, so their size is bounded by the date range.
    period_window = Window.partitionBy(*PROBLEM_KEY_COLUMNS).orderBy("period")
    episode_window = Window.partitionBy(*PROBLEM_KEY_COLUMNS, "started_at")
    is_within_gap = (
        unix_seconds("first_at") - unix_seconds(lag("last_at").over(period_window))
        <= gap_seconds
    )
    episodes = (
        reports.groupBy(*period_key)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            count("*").alias("n"),
        )
        .withColumn("start", when(is_within_gap, None).otherwise(col("first_at")))
        .withColumn("started_at", F.max("start").over(period_window))
        .withColumns(
            {
                "ended_at": F.max("last_at").over(episode_window),
                "n": F.sum("n").over(episode_window),
            }
        )
        .filter("n > 1")
        .select(*period_key, "started_at", "ended_at")
    )
    return (
        salted_join(reports, episodes, period_key, ["id", "source_donnees"])
        .groupBy(*PROBLEM_KEY_COLUMNS, "started_at", "ended_at")
        .agg(
            count_distinct("id").alias("n_requests"),
            count_distinct("source_donnees").alias("n_sources"),
        )
        .filter("n_requests > 1")
    )


def _count_service_pairs(occurrences: DataFrame, block_size: int) -> DataFrame:
    """Count co-occurrences as ``type_a, type_b, n_both``, aggregating identical service sets before exploding pairs."""
    week_window = Window.partitionBy("district_week").orderBy("type_service")
    blocks = materialize(
        occurrences.withColumn(
            "block", floor((row_number().over(week_window) - 1) / block_size)
        )
        .groupBy("district_week", "block")
        .agg(sort_array(collect_list("type_service")).alias("types"))
    )
    later_blocks = blocks.filter("block > 0").selectExpr(
        "district_week",
        "types as later_types",
        "explode(sequence(0, block - 1)) as block",
    )
    return (
        blocks.filter("size(types) > 1")
        .selectExpr("types", "types as later_types")
        .union(
            blocks.join(later_blocks, ["district_week", "block"]).select(
                "types", "later_types"
            )
        )
        .groupBy("types", "later_types")
        .count()
        .selectExpr("explode(types) as type_a", "later_types", "count")
        .selectExpr("type_a", "explode(later_types) as type_b", "count")
        .filter("type_a < type_b")
        .groupBy("type_a", "type_b")
        .agg(F.sum("count").alias("n_both"))
    )


def service_associations(
    clean_df: DataFrame, block_size: int = SERVICES_PER_BLOCK
) -> DataFrame:
    """Find service pairs that co-occur in a district and week. A ``lift`` above 1 means more often than by chance."""
    district_week = struct(
        "commune", "quartier", trunc(utc_date("date_demande"), "week").alias("week")
    )
    occurrences = materialize(
        require_fields(clean_df, ["commune", "quartier"])
        .select(district_week.alias("district_week"), "type_service")
        .distinct()
    )
    n_district_weeks = occurrences.agg(count_distinct("district_week")).scalar()
    service_counts = occurrences.groupBy("type_service").count()
    return (
        _count_service_pairs(occurrences, block_size)
        .join(service_counts.toDF("type_a", "n_a"), "type_a")
        .join(service_counts.toDF("type_b", "n_b"), "type_b")
        .select("type_a", "type_b", "n_both", "n_a", "n_b")
        .withColumn(
            "lift",
            expr("double(n_both)") * n_district_weeks / expr("double(n_a) * n_b"),
        )
    )
