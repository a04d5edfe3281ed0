"""Update the published tables incrementally instead of rebuilding them."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    lit,
    timestamp_micros,
    unix_micros,
)

from civicdesk.operators.clean import clean_requests, get_latest_requests
from civicdesk.operators.summaries import MONTH_KEY, stats_by_month
from civicdesk.session import timestamp_statistics
from civicdesk.sources.raw_zone import read_raw
from civicdesk.sources.scratch import materialize
from civicdesk.sources.tables import KeyedTable, WriterProgress, Table

MONTH_COLUMNS = ["annee", "mois"]


def merge_requests(batch: DataFrame, location: str) -> None:
    """Upsert cleaned requests into a table with one row per id.

    The latest version of each id is kept, whether stored or incoming, so batches can be replayed or arrive out of order.
    Only the buckets containing the batch's ids are read and rewritten.
    """
    table = KeyedTable(batch.sparkSession, location, ["id"])
    latest = materialize(get_latest_requests(batch))
    stored = table.lookup(latest, latest.schema)
    # Skip stored versions older than the entire batch, since they are superseded. If the batch has a null
    # ingestion time, any stored version could be the latest, so none are skipped.
    earliest = (
        latest.select(unix_micros("date_ingestion").alias("micros"))
        .sort(asc_nulls_first("micros"))
        .first()
    )
    if earliest and earliest.micros is not None:
        stored = stored.filter(
            col("date_ingestion") >= timestamp_micros(lit(earliest.micros))
        )
    with timestamp_statistics(batch.sparkSession):
        table.upsert(get_latest_requests(latest.unionByName(stored)))


def add_to_monthly_summary(
    deltas: DataFrame,
    table: Table,
    progress: WriterProgress | None = None,
    **metadata: object,
) -> None:
    """Add materialized counts to the monthly summary, once per ``progress``, overwriting only affected partitions."""
    stored = table.read(or_empty=deltas.schema).join(
        deltas.select(*MONTH_COLUMNS).distinct(), MONTH_COLUMNS, "left_semi"
    )
    totals = (
        stored.unionByName(deltas)
        .groupBy(*MONTH_KEY)
        .agg(F.sum("nombre_demandes").alias("nombre_demandes"))
    )
    table.replace_partitions(
        materialize(totals.repartition(*MONTH_COLUMNS)),
        MONTH_COLUMNS,
        progress,
        **metadata,
    )


def refresh_monthly_summary(
    spark: SparkSession, raw_zone: str, table: Table
) -> DataFrame:
    """Aggregate the files added to the raw zone since the last refresh, regardless of their row dates.

    Processed files are recorded in the table metadata, so the refresh is idempotent. The summary is fully rebuilt
    if it is missing, if another job has replaced it, or if a processed file is gone because the zone was replaced.
    Returns the full summary with ``n_added`` and ``month_rewritten`` for this refresh.
    """
    files = sorted(read_raw(spark, raw_zone).inputFiles())
    processed_files = table.notes().get("counted_files")
    full_refresh = processed_files is None or not set(processed_files) <= set(files)
    new_files = (
        [raw_zone] if full_refresh else map(unquote, set(files) - set(processed_files))
    )
    deltas = materialize(stats_by_month(clean_requests(read_raw(spark, *new_files))))
    if full_refresh:
        table.replace(
            deltas.repartition(*MONTH_COLUMNS), MONTH_COLUMNS, counted_files=files
        )
    elif files != processed_files:
        add_to_monthly_summary(deltas, table, counted_files=files)

    rewritten_months = deltas.selectExpr(
        *MONTH_COLUMNS, "true as month_rewritten"
    ).distinct()
    return (
        table.read()
        .join(
            deltas.withColumnRenamed("nombre_demandes", "n_added"),
            list(MONTH_KEY),
            "left",
        )
        .join(rewritten_months, MONTH_COLUMNS, "left")
        .fillna({"n_added": 0, "month_rewritten": False})
    )
