"""Input readers and temporary output helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicdesk.jobs.daily import Targets
from civicdesk.operators.clean import clean_requests, filter_by_year
from civicdesk.operators.skew import ensure_min_parallelism
from civicdesk.sources.datasets import read_dataset
from civicdesk.sources.documents import (
    canonicalize_documents,
    import_collection,
    write_documents,
)
from civicdesk.sources.scratch import new_scratch_path
from civicdesk.sources.tables import Table
from civicdesk.sources.warehouse import ParquetWarehouse


def read_clean(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Read and clean the requests in the raw zone, optionally filtered to one year."""
    raw = read_dataset(spark, data_dir, "raw_requests")
    return clean_requests(raw if year is None else filter_by_year(raw, year))


def read_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored documents as canonical JSON."""
    return canonicalize_documents(
        ensure_min_parallelism(read_dataset(spark, data_dir, "stored_docs"), "_id")
    )


def seed_store(spark: SparkSession, data_dir: str) -> tuple[str, dict[str, str]]:
    """Seed a new file-based JSON document store with the stored documents and return its format and options."""
    store_config = "json", {"path": new_scratch_path(spark, "store")}
    write_documents(read_stored(spark, data_dir), *store_config)
    return store_config


def seed_collection(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> Table:
    """Create a collection seeded with the stored documents."""
    stored = ensure_min_parallelism(read_dataset(spark, data_dir, "stored_docs"), "_id")
    return import_collection(stored, location or new_scratch_path(spark, "collection"))


def prepare_daily_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Targets]:
    """Return the uploads and new daily run targets, with the collection seeded from the stored documents."""
    targets = Targets.below(spark, new_scratch_path(spark, "daily"))
    seed_collection(spark, data_dir, targets.collection)
    return read_dataset(spark, data_dir, "upload_files"), targets


def new_table(spark: SparkSession, name: str) -> Table:
    """Return a table at a new scratch path."""
    return Table(spark, new_scratch_path(spark, name))


def new_warehouse(spark: SparkSession, name: str = "warehouse") -> ParquetWarehouse:
    """Return a Parquet warehouse at a new scratch path."""
    return ParquetWarehouse(spark, new_scratch_path(spark, name))


def write_and_read_back(name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to a new scratch table and read it back."""
    return new_table(df.sparkSession, name).replace(df).read()
