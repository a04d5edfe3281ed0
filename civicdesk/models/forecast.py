"""Forecast monthly demand per commune and service, and backtest the forecast against actuals.

Most series are too sparse to estimate trend or seasonality, so both are pooled: a month's expected count
is the product of the series level, a global trend and the service's seasonal factor for that month of the year.
"""

from __future__ import annotations

import logging
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit

from civicdesk.models.holdout import EvaluationResult
from civicdesk.operators.clean import require_fields
from civicdesk.sources.scratch import materialize

log = logging.getLogger(__name__)

# Pseudo-count of non-seasonal requests that shrinks each seasonal factor towards 1.
SEASON_PRIOR_REQUESTS = 200


def _build_monthly_series(
    clean: DataFrame, first_month: date, n_train: int, horizon: int
) -> DataFrame:
    """Return each series' ``counts`` by month index, ``baseline`` and outlier-capped training counts (``usual``)."""
    month_index = expr(
        f"(annee - {first_month.year}) * 12 + mois - {first_month.month}"
    )
    return (
        require_fields(clean, ["commune"])
        .filter(month_index.between(0, n_train + horizon - 1))
        .groupBy("commune", "type_service", month_index.alias("month_no"))
        .count()
        .groupBy("commune", "type_service")
        .agg(
            expr("map_from_entries(collect_list(struct(month_no, count))) as counts"),
            expr(f"count_if(month_no < {n_train}) as n_months"),
            expr(
                f"sum(count) filter (where month_no < {n_train}) / {n_train} as baseline"
            ),
        )
        .selectExpr(
            "*",
            f"""transform(sequence(0, {n_train - 1}),
                          m -> least(coalesce(counts[m], 0), 1 + 1.5 * baseline + 3 * sqrt(baseline))) as usual""",
        )
    )


def _fit_global_trend(
    service_months: DataFrame, n_train: int, horizon: int
) -> list[float]:
    """Fit a linear trend to the monthly totals, normalized to sum to 1 over the training months."""
    totals = dict(service_months.groupBy("month_no").agg(F.sum("usual")).collect())
    observed = np.array(
        [totals.get(month_index, 0.0) for month_index in range(n_train)]
    )
    linear_fit = np.polynomial.Polynomial.fit(np.arange(n_train), observed, 1)
    trend = np.maximum(linear_fit(np.arange(n_train + horizon)), 1e-9)
    return (trend / trend[:n_train].sum()).tolist()


def _compute_seasonal_factors(service_months: DataFrame) -> DataFrame:
    """Compute each service's demand-to-trend ratio by month of year, smoothed with adjacent months at half weight."""
    return (
        service_months.selectExpr(
            "*", "trend * sum(usual) over (partition by type_service) as seasonless"
        )
        .selectExpr("*", "stack(3, -1, 0.5D, 0, 1D, 1, 0.5D) as (shift, weight)")
        .groupBy("type_service", expr("pmod(month_no + shift, 12) as month_of_year"))
        .agg(
            expr(f"sum(weight * usual) + {SEASON_PRIOR_REQUESTS} as observed"),
            expr(f"sum(weight * seasonless) + {SEASON_PRIOR_REQUESTS} as seasonless"),
        )
        .selectExpr("type_service", "month_of_year", "observed / seasonless as season")
    )


def forecast_monthly_demand(
    clean: DataFrame,
    first_month: date = date(2023, 1, 1),
    n_train: int = 33,
    horizon: int = 3,
    min_months: int = 12,
) -> EvaluationResult:
    """Forecast ``horizon`` months for series active in at least ``min_months`` of the ``n_train`` training months.

    The forecast is the median of a Poisson distribution with the expected mean, because the median minimizes
    absolute error. The score is the total absolute error; the baseline predicts each series' training mean.
    """
    series = materialize(_build_monthly_series(clean, first_month, n_train, horizon))
    service_months = materialize(
        series.selectExpr("type_service", "posexplode(usual) as (month_no, usual)")
        .groupBy("type_service", "month_no")
        .agg(F.sum("usual").alias("usual"))
    )
    trend = get(lit(_fit_global_trend(service_months, n_train, horizon)), "month_no")
    seasonal_factors = _compute_seasonal_factors(
        service_months.withColumn("trend", trend)
    )
    forecasts = materialize(
        series.filter(col("n_months") >= min_months)
        .selectExpr(
            "*", f"explode(sequence({n_train}, {n_train + horizon - 1})) as month_no"
        )
        .withColumns({"trend": trend, "month_of_year": expr("pmod(month_no, 12)")})
        .join(seasonal_factors, ["type_service", "month_of_year"], "left")
        .selectExpr(
            "*",
            "aggregate(usual, 0D, (level, n) -> level + n) * trend * coalesce(season, 1) as expected",
        )
        .selectExpr(
            "commune",
            "type_service",
            f"add_months(make_date({first_month.year}, {first_month.month}, 1), month_no) as month_start",
            "coalesce(counts[month_no], 0) as n_actual",
            "baseline",
            "double(floor(expected + 1 / 3)) as forecast",
        )
    )
    error, baseline_error = forecasts.selectExpr(
        "sum(abs(forecast - n_actual))", "sum(abs(baseline - n_actual))"
    ).first()
    log.info(
        "demand forecast: absolute error %s, against %s for the training mean",
        error,
        baseline_error,
    )
    return EvaluationResult(forecasts, error, baseline_error)
