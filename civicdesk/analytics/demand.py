"""Request volume by location and time.

Windows run over daily or monthly counts, so their size is bounded by the date range regardless of
how many requests a commune or service has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    unix_date,
)

from civicdesk.functions.dates import utc_date
from civicdesk.functions.rates import percentage
from civicdesk.functions.status import is_closed, is_open
from civicdesk.operators.clean import require_fields
from civicdesk.operators.ordered import OrderedGroups, group_sum, running_sum
from civicdesk.operators.summaries import MONTH_KEY, stats_by_month
from civicdesk.sources.scratch import materialize


def top_services_per_commune(clean_df: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most requested services in each commune, with their share of its requests."""
    counts = materialize(
        require_fields(clean_df, ["commune"])
        .groupBy("commune", "type_service")
        .agg(count("*").alias("n_requests"))
    )
    totals = counts.groupBy("commune").agg(F.sum("n_requests").alias("n_commune"))
    rank = row_number().over(
        Window.partitionBy("commune").orderBy(desc("n_requests"), "type_service")
    )
    return (
        counts.withColumn("rank_no", rank)
        .filter(col("rank_no") <= k)
        .join(totals, "commune")
        .selectExpr(
            "commune",
            "rank_no",
            "type_service",
            "n_requests",
            "n_requests / n_commune as share",
        )
    )


def monthly_growth(clean_df: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth in each service's monthly volume."""
    month_window = Window.partitionBy("type_service").orderBy(expr("annee * 12 + mois"))
    previous_counts = {
        name: coalesce(
            F.sum("n_requests").over(month_window.rangeBetween(-offset, -offset)),
            lit(0),
        )
        for name, offset in (("n_previous_month", 1), ("n_previous_year", 12))
    }
    return (
        stats_by_month(clean_df)
        .withColumnRenamed("nombre_demandes", "n_requests")
        .withColumns(previous_counts)
        .selectExpr(
            *MONTH_KEY,
            "n_requests",
            *previous_counts,
            "try_divide(100 * (n_requests - n_previous_month), n_previous_month) as month_growth_pct",
            "try_divide(100 * (n_requests - n_previous_year), n_previous_year) as year_growth_pct",
            "sum(n_requests) over (partition by type_service, annee order by mois) as n_year_to_date",
        )
    )


def rolling_commune_demand(clean_df: DataFrame) -> DataFrame:
    """Compute rolling 1-, 7- and 28-day volumes and the 28-day resolution rate per commune and day with requests."""
    day_window = Window.partitionBy("commune").orderBy("day_no")
    window_7d = day_window.rangeBetween(-6, 0)
    window_28d = day_window.rangeBetween(-27, 0)
    return (
        require_fields(clean_df, ["commune"])
        .groupBy("commune", utc_date("date_demande").alias("request_day"))
        .agg(count("*").alias("n_day"), count_if(is_closed()).alias("n_closed"))
        .withColumn("day_no", unix_date("request_day"))
        .select(
            "commune",
            "request_day",
            "n_day",
            F.sum("n_day").over(window_7d).alias("n_7_days"),
            F.sum("n_day").over(window_28d).alias("n_28_days"),
            F.sum("n_closed").over(window_28d).alias("n_closed"),
        )
        .withColumn("resolution_28_days", percentage("n_closed", "n_28_days"))
        .drop("n_closed")
    )


def demand_spikes(
    clean_df: DataFrame,
    baseline_days: int = 28,
    min_requests: int = 5,
    z_threshold: int = 3,
) -> DataFrame:
    """Find days when a commune's demand for a service has a z-score above ``z_threshold`` against the preceding days.

    Days without requests count as zero. The inequality is squared and rearranged to use only whole
    numbers, so rounding errors cannot affect results at the threshold.
    """
    baseline_window = (
        Window.partitionBy("commune", "type_service")
        .orderBy("day_no")
        .rangeBetween(-baseline_days, -1)
    )
    n = col("n_requests").cast("decimal(13)")

    def sum_over_baseline(value: Column) -> Column:
        return coalesce(F.sum(value).over(baseline_window), lit(0))

    return (
        require_fields(clean_df, ["commune"])
        .groupBy(
            "commune", "type_service", utc_date("date_demande").alias("request_day")
        )
        .agg(count("*").alias("n_requests"))
        .withColumn("day_no", unix_date("request_day"))
        .withColumns(
            {"total": sum_over_baseline(n), "squares": sum_over_baseline(n * n)}
        )
        .filter(col("n_requests") >= min_requests)
        .selectExpr(
            "*",
            f"{baseline_days} * n_requests - total as excess",
            f"{baseline_days} * squares - total * total as spread",
        )
        .filter(f"excess > 0 and excess * excess > {z_threshold**2} * spread")
        .selectExpr(
            "commune",
            "type_service",
            "request_day",
            "n_requests",
            f"double(total) / {baseline_days} as baseline_mean",
            f"sqrt(spread) / {baseline_days} as baseline_stddev",
        )
    )


def high_demand_districts(clean_df: DataFrame, share: float = 0.5) -> DataFrame:
    """Rank districts by volume and return the fewest whose cumulative share of requests reaches ``share``."""
    districts = materialize(
        require_fields(clean_df, ["commune", "quartier"])
        .groupBy("commune", "quartier")
        .agg(count("*").alias("n_requests"), count_if(is_open()).alias("n_open"))
        .withColumn("largest_first", -col("n_requests"))
    )
    n_requests = col("n_requests")
    return (
        OrderedGroups(districts, [], ["largest_first", "commune", "quartier"])
        .annotate(
            rank_no=running_sum(lit(1)),
            up_to=running_sum(n_requests),
            n_total=group_sum(n_requests),
        )
        .filter(col("up_to") - n_requests < col("n_total") * share)
        .selectExpr(
            "commune",
            "quartier",
            "rank_no",
            "n_requests",
            "n_open",
            "up_to / n_total as cumulative_share",
        )
    )


def demand_per_capita(clean_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute requests per thousand inhabitants for each official commune and its region.

    Requests identify communes by name only, so when communes share a name, all are attributed to the smallest id.
    """
    counts = (
        require_fields(clean_df, ["commune"])
        .groupBy("commune")
        .agg(count("*").alias("n_named"))
    )
    region_window = "over (partition by region_name)"
    return (
        registry.selectExpr(
            "*", "commune_id = min(commune_id) over (partition by commune) as owns_name"
        )
        .join(counts, "commune", "left")
        .selectExpr(
            "commune_id",
            "commune",
            "region_name",
            "if(owns_name, coalesce(n_named, 0), 0) as n_requests",
            "if(population > 0, double(population), null) as inhabitants",
        )
        .selectExpr(
            "* except (inhabitants)",
            "1000 * n_requests / inhabitants as per_thousand",
            f"""if(region_name is null, null,
                   1000 * sum(if(inhabitants is null, 0, n_requests)) {region_window} / sum(inhabitants) {region_window}
                ) as region_per_thousand""",
        )
    )
