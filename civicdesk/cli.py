"""Load, harmonize, publish and query citizens' service requests. Exits with 1 if the job fails."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from civicdesk import schemas
from civicdesk.analytics.history import resolution_history
from civicdesk.jobs import (
    conform,
    daily,
    incremental,
    ingest,
    load,
    lookups,
    process,
    withdraw,
)
from civicdesk.operators import reports
from civicdesk.operators.checks import DataCheckError, reconcile_tables
from civicdesk.operators.clean import clean_requests
from civicdesk.plans.catalog import all_queries
from civicdesk.schemas import (
    CLEANED_TABLE,
    LOCATION_SUMMARY_TABLE,
    MONTHLY_SUMMARY_TABLE,
)
from civicdesk.session import build_session, create_literal_df
from civicdesk.sources.declared import DeclaredWarehouse
from civicdesk.sources.documents import (
    export_json_lines,
    import_collection,
    read_json_lines,
)
from civicdesk.sources.jdbc import JdbcWarehouse
from civicdesk.sources.raw_zone import read_raw
from civicdesk.sources.tables import DEFAULT_BUCKETS, Table
from civicdesk.sources.uploads import read_uploads
from civicdesk.sources.warehouse import ParquetWarehouse, Warehouse, register_views
from civicdesk.streaming.batches import wait_for
from civicdesk.streaming.folders import STREAM_JOBS, start_on_folder

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def _create_warehouse(
    spark: SparkSession, args: Arguments, database: type[JdbcWarehouse] = JdbcWarehouse
) -> Warehouse:
    if not args.warehouse.startswith("jdbc:"):
        return ParquetWarehouse(spark, args.warehouse)
    return database(
        spark,
        args.warehouse,
        json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {},
    )


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.show, truncate=False)


def _read_export(spark: SparkSession, location: str | None, layout: str) -> DataFrame:
    if not location:
        return create_literal_df(spark, [], schemas.COLLECTION)
    if layout == "files":
        return read_json_lines(spark, location)
    return spark.read.schema(schemas.COLLECTION).parquet(location)


def _import(spark: SparkSession, args: Arguments) -> dict:
    """Start a collection from a document database's export: JSON lines, or a Parquet table of _id and doc."""
    collection = import_collection(
        _read_export(spark, args.export, args.layout), args.collection, args.buckets
    )
    return {"n_stored": collection.read().count()}


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write a collection to a new folder as JSON lines, as a backup or for a document database to import."""
    export_json_lines(Table(spark, args.collection).read(), args.export)


def _load(spark: SparkSession, args: Arguments) -> dict:
    """Upsert JSON array files into the collection."""
    tables = {"quarantine": args.quarantine, "change_log": args.change_log}
    counts = load.load_from(spark, args.uploads, args.collection, args.layout, **tables)
    if args.strict and counts.n_rejected_files:
        raise DataCheckError(
            f"{counts.n_rejected_files} of {counts.n_files} files were rejected"
        )
    return counts._asdict()


def _store(spark: SparkSession, args: Arguments) -> dict:
    """Upsert JSON array files into a document store that other programs read."""
    uploads = read_uploads(spark, args.uploads, args.layout)
    stored = load.load_into_store(
        uploads, args.format, dict(args.option), args.quarantine
    )
    return dict(stored.groupBy("action").count().collect())


def _ingest(spark: SparkSession, args: Arguments) -> dict:
    """Harmonize the documents of a collection, or of any Spark source, into the raw zone."""
    if args.collection:
        return ingest.ingest_collection(spark, args.collection, args.raw_zone)._asdict()
    return ingest.ingest_source(
        spark, args.format, dict(args.option), args.raw_zone
    )._asdict()


def _process(spark: SparkSession, args: Arguments) -> dict:
    """Clean the raw zone and replace the request table and its two summaries."""
    return process.process_raw_zone(
        spark, args.raw_zone, _create_warehouse(spark, args), args.quarantine
    )._asdict()


def _conform(spark: SparkSession, args: Arguments) -> None:
    """Like process, but in the declared schemas, with what does not fit them quarantined."""
    places = _create_warehouse(spark, args, DeclaredWarehouse), ParquetWarehouse(
        spark, args.quarantine
    )
    clean = clean_requests(read_raw(spark, args.raw_zone))
    conform.publish_declared_requests(clean, *places)
    conform.publish_declared_summaries(clean, *places)


def _build_targets(spark: SparkSession, args: Arguments) -> daily.Targets:
    targets = daily.Targets.below(spark, args.root)
    return (
        targets._replace(warehouse=_create_warehouse(spark, args))
        if args.warehouse
        else targets
    )


def _daily(spark: SparkSession, args: Arguments) -> dict | None:
    """Load, ingest, process and check, keeping all outputs below one folder."""
    uploads = read_uploads(spark, args.uploads, args.layout)
    targets = _build_targets(spark, args)
    return daily.run_daily(
        uploads,
        targets,
        None,
        args.retries,
        args.retry_delay,
        args.stop_after,
        args.repairs,
    )


def _withdraw(spark: SparkSession, args: Arguments) -> dict:
    """Take files back out of a daily run's outputs, given all uploads loaded so far."""
    archive = read_uploads(spark, args.uploads, args.layout)
    initial = _read_export(spark, args.initial, args.layout)
    mistaken = archive.filter(archive.file_id.cast("string").isin(args.file_ids))
    if mistaken.select("file_id").distinct().count() < len(set(args.file_ids)):
        raise DataCheckError(f"not all of {args.file_ids} are in {args.uploads}")
    outcome = withdraw.withdraw_uploads(
        mistaken, archive, initial, _build_targets(spark, args), args.repairs
    )
    return dict(outcome.groupBy("action").count().collect())


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the resolution rates as they stood at the end of every month, from all uploads."""
    uploads = read_uploads(spark, args.uploads, args.layout)
    initial = _read_export(spark, args.initial, args.layout)
    Table(spark, args.table).replace(resolution_history(uploads, initial))


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a batch of raw rows by id into a table of current requests."""
    incremental.merge_requests(
        clean_requests(read_raw(spark, args.raw_zone)), args.table
    )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Count a raw zone's new files into a monthly summary that only this command writes."""
    incremental.refresh_monthly_summary(spark, args.raw_zone, Table(spark, args.table))


def _cluster(spark: SparkSession, args: Arguments) -> None:
    """Store the clean requests for lookups by date, service, status and commune."""
    lookups.store_for_lookups(
        clean_requests(read_raw(spark, args.raw_zone)), args.table
    )


def _history(spark: SparkSession, args: Arguments) -> dict:
    """List the folders with a table's replaced rows, which a retention policy may remove."""
    return {"history": Table(spark, args.table).history()}


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that land in a folder, keeping its tables below another."""
    wait_for(
        start_on_folder(
            spark, args.job, args.landing, args.root, args.every, **dict(args.option)
        )
    )


def _get_reports(year: int) -> dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]:
    """Each report with the published table that it reads."""
    return {
        "preview": (CLEANED_TABLE, reports.preview),
        "total_requests": (CLEANED_TABLE, reports.total_requests),
        "requests_by_type": (CLEANED_TABLE, reports.requests_by_type),
        "top_communes": (CLEANED_TABLE, reports.top_communes),
        "status_share": (CLEANED_TABLE, reports.status_share),
        "open_closed_by_commune": (CLEANED_TABLE, reports.open_closed_by_commune),
        "requests_by_year": (CLEANED_TABLE, reports.requests_by_year),
        "requests_by_month": (
            CLEANED_TABLE,
            partial(reports.requests_by_month, year=year),
        ),
        "requests_by_weekday": (CLEANED_TABLE, reports.requests_by_weekday),
        "top_type_locations": (LOCATION_SUMMARY_TABLE, reports.top_type_locations),
        "best_resolution": (LOCATION_SUMMARY_TABLE, reports.best_resolution),
        "monthly_trend": (
            MONTHLY_SUMMARY_TABLE,
            partial(reports.monthly_trend, year=year),
        ),
    }


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run a standard report on the published tables."""
    table, report = _get_reports(args.year)[args.name]
    _write_or_show(report(_create_warehouse(spark, args).read(table)), args)


def _reconcile(spark: SparkSession, args: Arguments) -> None:
    """Show, per service, what each of the three published tables counts."""
    _write_or_show(reconcile_tables(_create_warehouse(spark, args)), args)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run Spark SQL on the published tables."""
    register_views(_create_warehouse(spark, args))
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a data folder."""
    _write_or_show(all_queries()[args.name](spark, args.data_dir), args)


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    pairs = {"type": _pair, "action": "append", "default": [], "metavar": "NAME=VALUE"}
    choices = {
        ("report", "name"): _get_reports(0),
        ("query", "name"): all_queries(),
        ("stream", "job"): STREAM_JOBS,
    }
    parser = argparse.ArgumentParser(prog="civicdesk", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    parser.add_argument("--conf", help="a Spark setting", **pairs)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *positionals: str, parents: Sequence = ()
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        for positional in positionals:
            added.add_argument(positional, choices=choices.get((name, positional)))
        return added

    layout, database, result, run, start = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    layout.add_argument(
        "--layout",
        choices=("files", "table"),
        default="files",
        help="JSON files, or Parquet rows",
    )
    database.add_argument(
        "--jdbc-options",
        type=Path,
        help="JSON file of options such as user, for a jdbc: warehouse",
    )
    result.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing some",
    )
    result.add_argument("--show", type=int, default=50, metavar="ROWS")
    run.add_argument(
        "--warehouse",
        help="a folder or jdbc: URL to publish to instead of <root>/warehouse",
    )
    run.add_argument(
        "--repairs",
        action="store_true",
        help="recover dates, coordinates and statuses before cleaning",
    )
    start.add_argument(
        "--initial", help="the export that the collection was imported from, if any"
    )

    importing = command(_import, "export", "collection", parents=[layout])
    importing.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="about ten per gigabyte of Parquet",
    )
    command(_export, "collection", "export")
    loading = command(_load, "uploads", "collection", parents=[layout])
    loading.add_argument("--quarantine", help="table for the rejected files")
    loading.add_argument(
        "--change-log", help="table for the changes to stored documents"
    )
    loading.add_argument(
        "--strict",
        action="store_true",
        help="load the good files, but fail if any was rejected",
    )
    storing = command(_store, "uploads", "format", parents=[layout])
    storing.add_argument(
        "--option", help="an option of the store, such as its path", **pairs
    )
    storing.add_argument("--quarantine", help="table for the rejected files")
    ingesting = command(_ingest, "raw_zone")
    source = ingesting.add_mutually_exclusive_group(required=True)
    source.add_argument("--collection")
    source.add_argument("--format", help="a Spark source such as json or parquet")
    ingesting.add_argument(
        "--option", help="an option of the source, such as its path", **pairs
    )
    processing = command(_process, "raw_zone", "warehouse", parents=[database])
    processing.add_argument(
        "--quarantine", help="table for the rows that cleaning drops"
    )
    command(_conform, "raw_zone", "warehouse", "quarantine", parents=[database])
    running = command(_daily, "uploads", "root", parents=[layout, database, run])
    running.add_argument("--retries", type=int, default=daily.RETRIES)
    running.add_argument(
        "--retry-delay",
        type=float,
        default=daily.RETRY_DELAY_SECONDS,
        metavar="SECONDS",
    )
    running.add_argument("--stop-after", choices=daily.STEPS)
    for maintain in (_merge, _refresh, _cluster):
        command(maintain, "raw_zone", "table")
    command(
        _withdraw, "uploads", "root", parents=[layout, database, run, start]
    ).add_argument("file_ids", nargs="+")
    command(_backfill, "uploads", "table", parents=[layout, start])
    command(_history, "table")
    streaming = command(_stream, "job", "landing", "root")
    streaming.add_argument(
        "--every",
        help="an interval such as '1 minute'; without it, stop once caught up",
    )
    streaming.add_argument(
        "--option",
        help="an option of Spark's file source, such as maxFilesPerTrigger",
        **pairs,
    )
    command(_report, "name", "warehouse", parents=[database, result]).add_argument(
        "--year", type=int, default=2025
    )
    command(_reconcile, "warehouse", parents=[database, result])
    command(_sql, "warehouse", "statement", parents=[database, result])
    command(_query, "name", "data_dir", parents=[result])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its counts as JSON if it has any, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("civicdesk").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        master=args.master, settings=dict(args.conf)
    )
    try:
        counts = args.run(spark, args)
    except Exception:
        log.exception("the job failed")
        return 1
    if counts:
        print(json.dumps(counts))
    return 0
