"""Start a streaming job on a landing folder, using the standard table and checkpoint locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicdesk import schemas
from civicdesk.sources.uploads import ANY_FILE_AGE, watch_upload_folder
from civicdesk.sources.warehouse import ParquetWarehouse
from civicdesk.streaming import collection, monitors, raw_zone
from civicdesk.streaming.batches import RunningJob

STREAM_JOBS = (
    "load",
    "upsert",
    "rates",
    "ingest",
    "process",
    "dedup",
    "surges",
    "overdue",
)


def start_on_folder(
    spark: SparkSession,
    job: str,
    landing: str,
    root: str,
    every: str | None = None,
    **options: str,
) -> RunningJob:
    """Start one of ``STREAM_JOBS``, writing under ``root``. ``options`` are passed to Spark's file source.

    ``load`` expects JSON array files in ``landing``. ``process`` and ``surges`` expect Parquet files of raw rows,
    such as those ``ingest`` writes to ``<root>/live_raw``. All other jobs expect Parquet files of feed deliveries.
    """

    def read_landing_stream(schema: str) -> DataFrame:
        return (
            spark.readStream.schema(schema)
            .options(**ANY_FILE_AGE | options)
            .parquet(landing)
        )

    warehouse = ParquetWarehouse(spark, f"{root}/warehouse")
    collection_path = f"{root}/collection"
    quarantine_path = f"{root}/quarantine/{job}"
    job_kwargs = {"checkpoint": f"{root}/checkpoints/{job}", "every": every}
    match job:
        case "load":
            uploads = watch_upload_folder(spark, landing, **options)
            return collection.stream_load_files(
                uploads, collection_path, quarantine_path, landing=landing, **job_kwargs
            )
        case "upsert" | "rates":
            job_kwargs["summary"] = (
                warehouse.table(schemas.LOCATION_SUMMARY_TABLE).location
                if job == "rates"
                else None
            )
            return collection.stream_upsert_feed(
                read_landing_stream(schemas.REQUEST_FEED),
                collection_path,
                quarantine_path,
                **job_kwargs,
            )
        case "ingest":
            output_paths = f"{root}/live_raw", quarantine_path
            return raw_zone.stream_ingest_raw_zone(
                read_landing_stream(schemas.REQUEST_FEED), *output_paths, **job_kwargs
            )
        case "process":
            return raw_zone.stream_process_raw_zone(
                read_landing_stream(schemas.RAW_REQUESTS), warehouse, **job_kwargs
            )
        case "dedup":
            return monitors.stream_dedup_deliveries(
                read_landing_stream(schemas.REQUEST_FEED),
                f"{root}/distinct_documents",
                **job_kwargs,
            )
        case "surges":
            table_paths = f"{root}/surge_alerts", f"{root}/surge_sightings"
            return monitors.stream_surge_alerts(
                read_landing_stream(schemas.RAW_REQUESTS), *table_paths, **job_kwargs
            )
        case "overdue":
            table_paths = f"{root}/overdue_requests", f"{root}/tracked_requests"
            return monitors.stream_overdue_requests(
                read_landing_stream(schemas.REQUEST_FEED), *table_paths, **job_kwargs
            )
    raise ValueError(f"job must be one of {STREAM_JOBS}, not {job!r}")
