"""Queries that load uploaded files into the document collection."""

from __future__ import annotations

from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from civicdesk.jobs import load
from civicdesk.operators import intake
from civicdesk.operators.skew import build_key_filter
from civicdesk.plans.inputs import write_and_read_back, seed_collection, seed_store
from civicdesk.session import create_literal_df
from civicdesk.sources.datasets import dataset_path, read_dataset
from civicdesk.sources.documents import (
    export_json_lines,
    import_collection,
    read_json_lines,
)
from civicdesk.sources.scratch import materialize, new_scratch_path


def _load(spark: SparkSession, data_dir: str) -> load.Load:
    stored = read_dataset(spark, data_dir, "stored_docs")
    return load.Load(
        read_dataset(spark, data_dir, "upload_files"),
        lambda keys: stored.transform(build_key_filter(keys)),
    )


def _count_changed(before: DataFrame, files_before: set[str], after: DataFrame) -> int:
    """Count collection rows with a new key or a modified document. Null keys always count as new."""
    if set(after.inputFiles()) == files_before:
        # Table files are immutable, so an unchanged file set means the documents are unchanged.
        return after.filter("_id is null").count()
    return after.join(before, ["_id", "doc"], "left_anti").count()


def check_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a load would accept each uploaded file, with the reason for any rejection."""
    return intake.check_upload_files(read_dataset(spark, data_dir, "upload_files"))


def document_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage key and content hash of every delivery in the feed."""
    keyed_feed = intake.add_delivery_keys(
        read_dataset(spark, data_dir, "request_feed"), always_hash=True
    )
    return keyed_feed.selectExpr(
        "feed_id", "_id as doc_key", "key_source", "content_hash"
    )


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded files into the collection and return its documents."""
    collection = seed_collection(spark, data_dir)
    uploads_path = dataset_path(data_dir, "upload_files")
    load.load_from(
        spark,
        uploads_path,
        collection.location,
        "table",
        quarantine=new_scratch_path(spark, "rejected_files"),
    )
    return collection.read().select("_id", "doc")


def load_to_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded files into a document store and return its documents with their load outcomes."""
    uploads = read_dataset(spark, data_dir, "upload_files")
    return load.load_into_store(
        uploads, *seed_store(spark, data_dir), new_scratch_path(spark, "rejected_files")
    )


def load_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inserted, matched and modified counts per file, with the resulting collection size."""
    return _load(spark, data_dir).file_report(
        read_dataset(spark, data_dir, "stored_docs").count()
    )


def load_documents_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same files twice and return each run's counts to show that the load is idempotent."""
    collection = seed_collection(spark, data_dir)
    uploads = read_dataset(spark, data_dir, "upload_files")
    metric_names = ("n_read", "n_inserted", "n_matched", "n_modified", "n_stored")
    runs = []
    for run_no in (1, 2):
        stored = collection.read()
        before = materialize(stored.select("_id", "doc"))
        files_before = set(stored.inputFiles())
        counts = load.load_documents(uploads, collection.location)
        n_changed = _count_changed(before, files_before, collection.read())
        runs.append((run_no, *attrgetter(*metric_names)(counts), n_changed))
    return create_literal_df(
        spark,
        runs,
        "run_no int, "
        + ", ".join(f"{name} bigint" for name in (*metric_names, "n_changed")),
    )


def load_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a load's audit trail: each added or changed member, with its old and new values."""
    return write_and_read_back("change_log", _load(spark, data_dir).change_log())


def load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and report the changes in counts per service and commune."""
    return _load(spark, data_dir).impact()


def backup_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored documents as JSON Lines, restore them into a new collection and return them."""
    backup_path = new_scratch_path(spark, "backup")
    export_json_lines(seed_collection(spark, data_dir).read(), backup_path)
    restored = import_collection(
        read_json_lines(spark, backup_path), new_scratch_path(spark, "collection")
    )
    return restored.read().select("_id", "doc")
