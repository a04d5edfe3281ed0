"""Run each daily pipeline step in isolation to trace how a document is transformed or why it is dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicdesk.functions import status
from civicdesk.jobs.ingest import ingest_source
from civicdesk.operators import checks, clean, intake, reports, summaries, upsert
from civicdesk.operators import harmonize as fields
from civicdesk.plans.inputs import read_clean, read_stored, seed_store
from civicdesk.session import create_literal_df
from civicdesk.sources import documents, raw_zone
from civicdesk.sources.datasets import dataset_path, read_dataset
from civicdesk.sources.scratch import materialize, new_scratch_path


def _read_uploaded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.select_documents(
        intake.read_json_array(read_dataset(spark, data_dir, "upload_files"))
    )


def _read_resolved_field(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    docs_df = read_documents(spark, data_dir)
    return docs_df.select("_id", fields.resolve_field(docs_df, target).alias(target))


def _read_field_values(spark: SparkSession, data_dir: str, *forms: str) -> DataFrame:
    candidates = [
        candidate
        for field_candidates in fields.FIELD_MAPPING.values()
        for candidate in field_candidates
    ]
    selected = [
        candidate for candidate in candidates if not forms or candidate.form in forms
    ]
    return fields.extract_field_values(read_documents(spark, data_dir), selected)


def read_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file ID, position, key and member count of each document in the accepted files."""
    return _read_uploaded_documents(spark, data_dir).selectExpr(
        "file_id", "pos", "_id", "size(members) as n_members"
    )


def collapse_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the uploaded documents by key, ignoring any stored documents."""
    return upsert.collapse_batch(_read_uploaded_documents(spark, data_dir))


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and return the documents it would write."""
    batch_df = materialize(_read_uploaded_documents(spark, data_dir))
    return upsert.upsert_documents(
        read_dataset(spark, data_dir, "stored_docs"), batch_df
    )


def write_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored documents to a new JSON document store and read them back."""
    return documents.read_store(spark, *seed_store(spark, data_dir))


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of stored documents, failing if there are none."""
    n_documents = checks.check_not_empty(
        read_dataset(spark, data_dir, "stored_docs"), "the collection"
    )
    return create_literal_df(spark, [(n_documents,)], "n_documents bigint")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents using the union of all known source schemas."""
    return documents.read_documents(
        spark, "parquet", {"path": dataset_path(data_dir, "request_docs")}
    )


def extract_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source fields, including nested ones, with their extracted values."""
    return _read_field_values(spark, data_dir)


def guard_place_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each free-form location, with its commune if it is a valid place name."""
    return _read_field_values(spark, data_dir, fields.PLACE_NAME)


def parse_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each epoch value, with its parsed timestamp if it is in range."""
    return _read_field_values(spark, data_dir, fields.EPOCH_SECONDS)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date string, with its parsed timestamp if it matches its source field's format."""
    formats = {candidate.form for candidate in fields.FIELD_MAPPING["date"]} - {
        fields.EPOCH_SECONDS
    }
    return _read_field_values(spark, data_dir, *formats)


def resolve_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each document's request ID."""
    return _read_resolved_field(spark, data_dir, "id")


def resolve_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each document's service type."""
    return _read_resolved_field(spark, data_dir, "type")


def resolve_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each document's commune."""
    return _read_resolved_field(spark, data_dir, "commune")


def resolve_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each document's district."""
    return _read_resolved_field(spark, data_dir, "quartier")


def resolve_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each document's request timestamp."""
    return _read_resolved_field(spark, data_dir, "date")


def resolve_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each document's status, defaulting to open."""
    return _read_resolved_field(spark, data_dir, "statut")


def harmonize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored JSON document to a raw zone row with coordinates and lineage columns."""
    return fields.harmonize(
        fields.unpack_documents(read_stored(spark, data_dir)), keep=["_id"]
    )


def check_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a new raw zone and return its file and row counts, failing if it has no data files."""
    location = new_scratch_path(spark, "raw")
    counts = ingest_source(
        spark, "parquet", {"path": dataset_path(data_dir, "request_docs")}, location
    )
    schema = "n_files bigint, n_total bigint, n_with_type bigint, n_with_commune bigint"
    return create_literal_df(
        spark, [(checks.check_output(spark, location), *counts)], schema
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw zone."""
    return raw_zone.read_raw(spark, dataset_path(data_dir, "raw_requests"))


def preview_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of ten raw rows."""
    return reports.preview(read_raw(spark, data_dir), 10)


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have both a type and a date, without validating either value."""
    return clean.require_fields(read_raw(spark, data_dir), ["type", "date"])


def cast_request_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw dates to timestamps, dropping rows without a valid date."""
    return clean.cast_request_date(read_raw(spark, data_dir)).select(
        "id", "date", "date_demande"
    )


def add_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year, month and weekday to each raw row with a valid date."""
    return clean.add_calendar(cast_request_date(spark, data_dir))


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cleaned request as open, closed or other."""
    return read_clean(spark, data_dir).select(
        "id", "statut", status.classify_status().alias("status_class")
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, open and closed requests by service and source."""
    return summaries.status_counts(
        read_clean(spark, data_dir), ["type_service", "source_donnees"]
    )
