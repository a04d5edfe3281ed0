"""Analytical queries on demand, resolution, geography and the request lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicdesk.analytics import (
    cases,
    demand,
    incidents,
    lifecycle,
    recurrence,
    resolution,
    sketches,
    zones,
)
from civicdesk.plans.inputs import write_and_read_back, read_clean
from civicdesk.sources.datasets import read_dataset


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each request's status history, with validity periods."""
    return write_and_read_back(
        "status_history",
        lifecycle.status_history(read_dataset(spark, data_dir, "request_feed")),
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions and the wait time before each."""
    return lifecycle.status_transitions(read_dataset(spark, data_dir, "request_feed"))


def time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize time to close and reopenings per service."""
    return lifecycle.time_to_close(read_dataset(spark, data_dir, "request_feed"))


def closure_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival curve: the share of requests still unresolved by days elapsed."""
    return lifecycle.closure_curve(read_dataset(spark, data_dir, "request_feed"))


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open requests per day, with inflow and outflow."""
    return lifecycle.daily_backlog(read_dataset(spark, data_dir, "request_feed"))


def open_request_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the age of open requests per commune."""
    return resolution.open_request_ageing(read_dataset(spark, data_dir, "raw_requests"))


def commune_resolution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank communes by resolution rate within each year."""
    return resolution.commune_resolution_ranking(read_clean(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 closed requests per commune for on-site audits, with sampling weights."""
    return resolution.audit_sample(read_clean(spark, data_dir))


def top_services_per_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most requested services per commune."""
    return demand.top_services_per_commune(read_clean(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-on-month and year-on-year growth per service."""
    return demand.monthly_growth(read_clean(spark, data_dir))


def rolling_commune_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day and 28-day demand per commune."""
    return demand.rolling_commune_demand(read_clean(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily demand spikes by service and commune."""
    return demand.demand_spikes(read_clean(spark, data_dir))


def high_demand_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-volume districts that together account for half of all demand."""
    return demand.high_demand_districts(read_clean(spark, data_dir))


def demand_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per 1,000 inhabitants by commune and region."""
    return demand.demand_per_capita(
        read_clean(spark, data_dir), read_dataset(spark, data_dir, "commune_registry")
    )


def repeat_report_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repeated reports of the same problem into episodes."""
    return recurrence.repeat_report_episodes(read_clean(spark, data_dir))


def service_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of services that co-occur in the same district and week."""
    return recurrence.service_associations(read_clean(spark, data_dir))


def link_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents into cases by shared identifiers."""
    return cases.link_request_ids(read_dataset(spark, data_dir, "request_docs"))


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster requests into incidents by service, location and time."""
    return incidents.incident_clusters(read_clean(spark, data_dir))


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous geographic zones of high demand."""
    return zones.hotspot_zones(read_clean(spark, data_dir))


def place_crew_depots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select locations for 12 repair depots near open requests."""
    return zones.place_crew_depots(
        read_clean(spark, data_dir), read_dataset(spark, data_dir, "commune_registry")
    )


def approx_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct requests per commune, by year and overall, from stored sketches."""
    stored_sketches = write_and_read_back(
        "distinct_ids", sketches.distinct_id_summaries(read_clean(spark, data_dir))
    )
    return sketches.estimate_distinct_ids(stored_sketches)


def approx_ingestion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion delay percentiles per source and month."""
    return sketches.approx_ingestion_delay(read_clean(spark, data_dir))


def approx_frequent_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent (district, service) pairs, with approximate counts."""
    return sketches.approx_frequent_problems(read_clean(spark, data_dir))
