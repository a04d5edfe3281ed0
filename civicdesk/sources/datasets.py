"""Read the six input datasets, stored as ``<name>.parquet`` in a data directory, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicdesk import schemas

SCHEMAS = {
    "upload_files": schemas.UPLOAD_FILES,
    "stored_docs": schemas.COLLECTION,
    "request_feed": schemas.REQUEST_FEED,
    "request_docs": schemas.REQUEST_DOCS,
    "raw_requests": schemas.RAW_REQUESTS,
    "commune_registry": schemas.COMMUNE_REGISTRY,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of an input dataset."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))
