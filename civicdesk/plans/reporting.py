"""Standard reports computed directly from the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicdesk.operators import reports, summaries
from civicdesk.plans.inputs import read_clean


def preview_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of five cleaned requests."""
    return reports.preview(read_clean(spark, data_dir))


def total_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned requests."""
    return reports.total_requests(read_clean(spark, data_dir))


def requests_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per service type."""
    return reports.requests_by_type(read_clean(spark, data_dir))


def top_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 communes by request count."""
    return reports.top_communes(read_clean(spark, data_dir))


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of requests in each status."""
    return reports.status_share(read_clean(spark, data_dir))


def open_closed_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare open and closed requests in the top 10 communes by request count."""
    return reports.open_closed_by_commune(read_clean(spark, data_dir))


def requests_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per year."""
    return reports.requests_by_year(read_clean(spark, data_dir))


def requests_by_month(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Count requests per month for ``year``."""
    return reports.requests_by_month(read_clean(spark, data_dir, year), year)


def requests_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day of the week."""
    return reports.requests_by_weekday(read_clean(spark, data_dir))


def top_type_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 (service, commune) pairs by request count."""
    return reports.top_type_locations(
        summaries.stats_by_type_location(read_clean(spark, data_dir))
    )


def best_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 (service, commune) pairs by resolution rate."""
    return reports.best_resolution(
        summaries.stats_by_type_location(read_clean(spark, data_dir))
    )


def monthly_trend(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Return monthly request volumes per service for ``year``."""
    return reports.monthly_trend(
        summaries.stats_by_month(read_clean(spark, data_dir, year)), year
    )
