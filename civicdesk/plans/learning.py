"""Queries that train a model and return its results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicdesk.models import (
    closure,
    duplicates,
    field_mappings,
    forecast,
    segments,
    service_type,
    topics,
)
from civicdesk.plans.inputs import read_clean
from civicdesk.sources.datasets import read_dataset
from civicdesk.sources.scratch import new_scratch_path


def predict_missing_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the service type from the comment text of every document that has a comment."""
    documents = read_dataset(spark, data_dir, "request_docs")
    return service_type.predict_missing_type(
        documents, new_scratch_path(spark, "service_type_model")
    ).rows


def predict_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request's probability of being closed."""
    return closure.predict_resolution(
        read_clean(spark, data_dir), new_scratch_path(spark, "closure_model")
    ).rows


def forecast_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly demand forecast for Q4 2025 alongside the actuals."""
    return forecast.forecast_monthly_demand(read_clean(spark, data_dir)).rows


def segment_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster communes into five segments by service mix."""
    return segments.segment_communes(read_clean(spark, data_dir))


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cross-service topics from the comments and report their prevalence."""
    return topics.comment_topics(read_dataset(spark, data_dir, "request_docs"))


def match_duplicate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents that are likely duplicates of the same request."""
    return duplicates.match_duplicate_requests(
        read_dataset(spark, data_dir, "request_docs")
    )


def suggest_field_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a harmonized column and a date format for each unmapped feed field."""
    feed = read_dataset(spark, data_dir, "request_feed")
    stored = read_dataset(spark, data_dir, "stored_docs")
    return field_mappings.suggest_field_mappings(feed, stored)
