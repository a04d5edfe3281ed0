"""Queries that harmonize, clean and publish requests, as a full refresh or incrementally."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit

from civicdesk import schemas
from civicdesk.analytics.history import resolution_history
from civicdesk.functions.dates import utc_date, utc_year_start
from civicdesk.jobs import (
    conform,
    daily,
    incremental,
    ingest,
    lookups,
    process,
    withdraw,
)
from civicdesk.operators import reports, summaries
from civicdesk.plans.inputs import (
    prepare_daily_inputs,
    new_table,
    new_warehouse,
    write_and_read_back,
    read_clean,
)
from civicdesk.schemas import (
    CLEANED_TABLE,
    LOCATION_SUMMARY_TABLE,
    MONTHLY_SUMMARY_TABLE,
)
from civicdesk.session import create_literal_df
from civicdesk.sources.datasets import dataset_path, read_dataset
from civicdesk.sources.declared import DeclaredWarehouse
from civicdesk.sources.jdbc import embedded_database
from civicdesk.sources.raw_zone import read_raw
from civicdesk.sources.scratch import new_scratch_path


def ingest_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the mixed-schema documents into a new raw zone and return its rows."""
    raw_zone = new_scratch_path(spark, "raw")
    ingest.ingest_source(
        spark, "parquet", {"path": dataset_path(data_dir, "request_docs")}, raw_zone
    )
    return read_raw(spark, raw_zone)


def process_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the request table and its two summaries, and return the request table."""
    warehouse = new_warehouse(spark)
    process.process_raw_zone(spark, dataset_path(data_dir, "raw_requests"), warehouse)
    return warehouse.read(CLEANED_TABLE)


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that cleaning drops and return them with their rejection reasons."""
    rejects = process.quarantine_rejects(
        read_dataset(spark, data_dir, "raw_requests"),
        new_scratch_path(spark, "quarantine"),
    )
    return rejects.select(
        "id", "type", "commune", "date", "source_donnees", "date_ingestion", "reason"
    )


def stats_by_type_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return request volumes and resolution rates by service and commune."""
    return write_and_read_back(
        LOCATION_SUMMARY_TABLE,
        summaries.stats_by_type_location(read_clean(spark, data_dir)),
    )


def stats_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return request volumes by month and service."""
    return write_and_read_back(
        MONTHLY_SUMMARY_TABLE, summaries.stats_by_month(read_clean(spark, data_dir))
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the dashboard cube: volumes and rates by year, service and commune, with all subtotals."""
    return write_and_read_back(
        "dashboard", summaries.dashboard_cube(read_clean(spark, data_dir))
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline and return the published summary by service and commune."""
    uploads, targets = prepare_daily_inputs(spark, data_dir)
    daily.run_daily(uploads, targets, retry_delay_seconds=0)
    return targets.warehouse.read(LOCATION_SUMMARY_TABLE)


def daily_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline and return the row count at each stage."""
    stage_counts = daily.run_daily(
        *prepare_daily_inputs(spark, data_dir), retry_delay_seconds=0
    )
    return create_literal_df(spark, stage_counts.items(), "stage string, n_rows bigint")


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    second_run_from: datetime = datetime(2025, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the request table after one full run and a second that is stopped before publishing and restarted."""
    uploads, targets = prepare_daily_inputs(spark, data_dir)
    in_first_run = col("received_at") < second_run_from
    daily.run_daily(uploads.filter(in_first_run), targets, retry_delay_seconds=0)
    daily.run_daily(
        uploads.filter(~in_first_run),
        targets,
        retry_delay_seconds=0,
        stop_after="ingest",
    )
    daily.run_daily(uploads.filter(~in_first_run), targets, retry_delay_seconds=0)
    return targets.warehouse.read(CLEANED_TABLE)


def daily_run_with_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline with date, coordinate and status repairs; return the requests and repairs applied."""
    uploads, targets = prepare_daily_inputs(spark, data_dir)
    daily.run_daily(uploads, targets, retry_delay_seconds=0, repairs=True)
    return targets.warehouse.read(CLEANED_TABLE).selectExpr("_id", "* except (_id)")


def withdraw_uploads(
    spark: SparkSession,
    data_dir: str,
    received_from: datetime = datetime(2025, 6, 1, tzinfo=UTC),
    received_before: datetime = datetime(2025, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Roll back one period's uploads after a full daily run and return the outcome for each document."""
    uploads, targets = prepare_daily_inputs(spark, data_dir)
    daily.run_daily(uploads, targets, retry_delay_seconds=0)
    to_withdraw = uploads.filter(
        (col("received_at") >= received_from) & (col("received_at") < received_before)
    )
    return withdraw.withdraw_uploads(
        to_withdraw, uploads, read_dataset(spark, data_dir, "stored_docs"), targets
    )


def backfill_resolution_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return month-end snapshots of resolution rates by service and commune."""
    inputs = (
        read_dataset(spark, data_dir, name) for name in ("upload_files", "stored_docs")
    )
    return write_and_read_back("resolution_history", resolution_history(*inputs))


def publish_plain_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun over existing outputs, then count rows and requests per output and service with a plain Parquet reader."""
    raw_zone = new_scratch_path(spark, "raw")
    warehouse = new_warehouse(spark)
    read_dataset(spark, data_dir, "raw_requests").write.parquet(raw_zone)
    process.process_raw_zone(spark, raw_zone, warehouse)
    ingest.ingest_source(
        spark, "parquet", {"path": dataset_path(data_dir, "request_docs")}, raw_zone
    )
    process.process_raw_zone(spark, raw_zone, warehouse)

    def count_by_service(dataset: str, location: str) -> DataFrame:
        df = spark.read.parquet(location).withColumnRenamed("type", "type_service")
        n_requests = (
            F.sum("nombre_demandes") if "nombre_demandes" in df.columns else count("*")
        )
        grouped = df.groupBy(lit(dataset).alias("dataset"), "type_service")
        return grouped.agg(count("*").alias("n_rows"), n_requests.alias("n_requests"))

    table_counts = [
        count_by_service(name, f"{warehouse.location}/{name}")
        for name in schemas.PUBLISHED_TABLES
    ]
    return reduce(DataFrame.union, table_counts, count_by_service("raw", raw_zone))


def publish_declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and reload the declared tables in an in-memory SQL database and return its column metadata."""
    clean = read_clean(spark, data_dir)
    quarantine = new_warehouse(spark, "quarantine")
    with embedded_database(spark) as url:
        database = DeclaredWarehouse(spark, url)
        for _ in range(2):
            conform.publish_declared_requests(clean, database, quarantine)
            conform.publish_declared_summaries(clean, database, quarantine)
        return database.describe()


def conform_cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the request table, conformed to its declared schema."""
    warehouse = new_warehouse(spark)
    conform.publish_declared_requests(
        read_clean(spark, data_dir), warehouse, new_warehouse(spark, "quarantine")
    )
    return warehouse.read(CLEANED_TABLE)


def conform_summary_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both summaries in their declared schemas and return the summary by service and commune."""
    warehouse = new_warehouse(spark)
    conform.publish_declared_summaries(
        read_clean(spark, data_dir), warehouse, new_warehouse(spark, "quarantine")
    )
    return warehouse.read(LOCATION_SUMMARY_TABLE)


def clustered_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one lookup each by month, service, status and highest-volume commune against the clustered table."""
    clustered = lookups.store_for_lookups(
        read_clean(spark, data_dir), new_scratch_path(spark, CLEANED_TABLE)
    )
    lookup_filters = {
        "date": {"annee": 2025, "mois": 3},
        "type": {"type_service": "éclairage"},
        "statut": {"statut": "pending"},
    }
    if top_commune := reports.top_communes(clustered, k=1).first():
        lookup_filters["commune"] = {"commune": top_commune.commune}
    columns = ["id", "date_demande", "type_service", "commune", "statut"]
    results = [
        lookups.find_requests(clustered, **filters).select(
            lit(name).alias("lookup"), *columns
        )
        for name, filters in lookup_filters.items()
    ]
    return reduce(DataFrame.union, results)


def merge_latest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge requests one ingestion year at a time and return the latest version of each."""
    clean = read_clean(spark, data_dir)
    table = new_table(spark, CLEANED_TABLE)
    ingestion_year = F.year(utc_date("date_ingestion"))
    years = (
        read_dataset(spark, data_dir, "raw_requests")
        .agg(collect_set(ingestion_year))
        .first()[0]
    )
    for year in sorted(years):
        # A range predicate on the stored column allows data skipping via Parquet statistics; a computed year does not.
        in_range = col("date_ingestion").between(
            utc_year_start(year), utc_year_start(year + 1)
        )
        incremental.merge_requests(
            clean.filter(ingestion_year == year).filter(in_range), table.location
        )
    return table.read(or_empty=clean.schema)


def refresh_changed_months(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = datetime(2025, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Build the monthly summary as of ``cut_off``, then refresh it incrementally with the rows ingested since."""
    raw = read_dataset(spark, data_dir, "raw_requests")
    table = new_table(spark, MONTHLY_SUMMARY_TABLE)
    raw_zone = new_scratch_path(spark, "raw")
    before_cut_off = col("date_ingestion") < cut_off
    raw.filter(before_cut_off).write.parquet(raw_zone)
    incremental.refresh_monthly_summary(spark, raw_zone, table)
    raw.filter(~before_cut_off).write.parquet(raw_zone, mode="append")
    return incremental.refresh_monthly_summary(spark, raw_zone, table)
