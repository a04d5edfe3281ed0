"""Approximate aggregations using bounded-size sketches, where exact results would shuffle every request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    to_json,
    unix_seconds,
    xxhash64,
)

from civicdesk.analytics.recurrence import PROBLEM_KEY_COLUMNS
from civicdesk.functions.dates import utc_month
from civicdesk.operators.clean import require_fields

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
DISTINCT_PRECISION_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# Maximum number of sketches in the final stage of a two-stage merge, regardless of the task count.
MERGE_SHARDS = 512


def distinct_id_summaries(clean_df: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of ids for each commune and year."""
    # Hash first so that empty ids are counted; the sketch would otherwise skip them.
    sketch = hll_sketch_agg(xxhash64("id"), DISTINCT_PRECISION_BITS)
    with_commune = require_fields(clean_df, ["commune"])
    return with_commune.groupBy("commune", "annee").agg(
        count("*").alias("n_rows"), sketch.alias("ids")
    )


def estimate_distinct_ids(summaries: DataFrame) -> DataFrame:
    """Estimate distinct ids per commune, by year and across all years (null ``annee``), using only the summaries."""
    all_years = summaries.groupBy("commune").agg(
        F.sum("n_rows").alias("n_rows"), hll_union_agg("ids").alias("ids")
    )
    periods = summaries.unionByName(all_years, allowMissingColumns=True)
    return periods.selectExpr(
        "commune",
        "annee",
        "n_rows",
        "least(hll_sketch_estimate(ids), n_rows) as approx_ids",
    )


def approx_ingestion_delay(clean_df: DataFrame) -> DataFrame:
    """Estimate percentiles of the request-to-ingestion delay in seconds, per source and ingestion month."""
    delay = unix_seconds("date_ingestion") - unix_seconds("date_demande")
    return (
        clean_df.groupBy(
            "source_donnees", utc_month("date_ingestion").alias("month_start")
        )
        .agg(
            count("*").alias("n_requests"),
            percentile_approx(delay, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias(
                "delays"
            ),
        )
        .selectExpr(
            "* except (delays)",
            "delays[0] as p50_seconds",
            "delays[1] as p90_seconds",
            "delays[2] as p99_seconds",
        )
    )


def approx_frequent_problems(
    clean_df: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find district-service heavy hitters: all with at least ``min_share`` of requests, none with under half that.

    Each task builds one frequent-items sketch, and the sketches are merged in two stages. Tracking
    ``16 / min_share`` items bounds the error in a share by ``min_share / 4``, so a threshold of
    ``0.75 * min_share`` separates the two groups.
    """
    max_items_tracked = round(16 / min_share)
    top_k = round(2 / min_share)
    return (
        require_fields(clean_df, ["commune", "quartier"])
        .select(
            to_json(array(*PROBLEM_KEY_COLUMNS)).alias("problem"),
            (spark_partition_id() % MERGE_SHARDS).alias("shard"),
        )
        .groupBy("shard")
        .agg(
            expr(f"approx_top_k_accumulate(problem, {max_items_tracked}) as sketch"),
            count("*").alias("n"),
        )
        # Group by a constant so that empty input yields no rows, unlike a global aggregate.
        .groupBy(lit(True))
        .agg(
            expr("approx_top_k_combine(sketch) as sketch"), F.sum("n").alias("n_total")
        )
        .selectExpr("n_total", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(col("count") >= col("n_total") * (0.75 * min_share))
        .withColumn("problem", from_json("item", "array<string>"))
        .selectExpr(
            *(f"problem[{i}] as {name}" for i, name in enumerate(PROBLEM_KEY_COLUMNS)),
            "count as approx_requests",
            "n_total",
        )
    )
