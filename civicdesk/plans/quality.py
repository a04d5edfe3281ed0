"""Queries for data quality audits and repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicdesk.analytics import audits, patches, repairs, spellings
from civicdesk.functions.dates import utc_date
from civicdesk.operators import checks, constraints
from civicdesk.plans.inputs import read_clean
from civicdesk.sources.datasets import read_dataset


def _read_raw_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "raw_requests"), read_dataset(
        spark, data_dir, "commune_registry"
    )


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type in the stored documents."""
    return audits.describe_schema(read_dataset(spark, data_dir, "stored_docs"))


def raw_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows, rows with a type and rows with a commune, per ingestion day and source."""
    group_cols = [utc_date("date_ingestion").alias("ingestion_day"), "source_donnees"]
    return checks.completeness(
        read_dataset(spark, data_dir, "raw_requests"), by=group_cols
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the request table's declared constraints, before and after cleaning."""
    return constraints.check_constraints(read_dataset(spark, data_dir, "raw_requests"))


def field_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each source field is present, selected and overridden during harmonization."""
    return audits.field_provenance(read_dataset(spark, data_dir, "request_docs"))


def document_shape_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly schema drift in the feed, flagging new document schemas and unmapped members."""
    return audits.document_shape_drift(read_dataset(spark, data_dir, "request_feed"))


def id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request IDs shared by multiple documents after harmonization."""
    return audits.id_collisions(read_dataset(spark, data_dir, "request_docs"))


def overloaded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key collisions in the feed that cause the upsert to merge different requests."""
    return patches.key_collisions(read_dataset(spark, data_dir, "request_feed"))


def incomplete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed keys whose merged document lacks a type or date, and flag whether a patch caused it."""
    return patches.incomplete_requests(read_dataset(spark, data_dir, "request_feed"))


def shadowed_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed keys whose latest reported status differs from the published status."""
    return patches.shadowed_statuses(read_dataset(spark, data_dir, "request_feed"))


def status_vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each status spelling is classified, by exact match and after normalization."""
    return spellings.status_vocabulary_audit(read_clean(spark, data_dir))


def normalized_resolution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resolution rates by service and commune after normalizing spelling variants."""
    return spellings.normalized_resolution_stats(read_clean(spark, data_dir))


def match_commune_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each commune spelling in the raw zone to an official commune."""
    return spellings.match_commune_names(*_read_raw_and_registry(spark, data_dir))


def match_district_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rare district spellings to the most likely common name in the same commune."""
    return spellings.match_district_names(read_clean(spark, data_dir))


def official_commune_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resolution rates per official commune after matching spellings and geolocating missing communes."""
    registry = read_dataset(spark, data_dir, "commune_registry")
    return spellings.official_commune_stats(read_clean(spark, data_dir), registry)


def recover_request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover dates for documents that have none after strict parsing."""
    return repairs.recover_request_dates(read_dataset(spark, data_dir, "request_docs"))


def extract_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract coordinates from the documents' free-form location field."""
    return repairs.extract_coordinates(read_dataset(spark, data_dir, "request_docs"))


def clean_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw coordinates against the service area and repair swapped or scaled values."""
    return repairs.clean_coordinates(*_read_raw_and_registry(spark, data_dir))


def locate_missing_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest official commune for rows with coordinates but no commune."""
    return repairs.locate_missing_communes(*_read_raw_and_registry(spark, data_dir))
