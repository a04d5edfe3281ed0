"""Incrementally update the document collection and its derived resolution rates from a stream.

Input can arrive out of order, so each stored member carries the ordering stamp of the document that set it, whether
from a stream or a batch load, and is overwritten only by a later one. The collection is the only state, and
each micro-batch reads and rewrites only the buckets that contain its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from civicdesk import schemas
from civicdesk.operators import intake
from civicdesk.operators.summaries import (
    LOCATION_KEY,
    add_resolution_rate,
    compute_summary_deltas,
    sum_status_counts,
)
from civicdesk.operators.upsert import (
    canonical_doc,
    partition_by_key,
    apply_patches,
    with_stored_versions,
)
from civicdesk.sources.documents import open_collection
from civicdesk.sources.scratch import materialize
from civicdesk.sources.tables import WriterProgress, Table
from civicdesk.sources.uploads import empty_uploads, without_withdrawn
from civicdesk.streaming.batches import for_each_batch


def _update_rates(
    summary: Table, before_df: DataFrame, after_df: DataFrame, progress: WriterProgress
) -> None:
    deltas_df = compute_summary_deltas(before_df, after_df)
    stored_df = summary.read(or_empty=deltas_df.schema).select(*deltas_df.columns)
    totals_df = (
        stored_df.union(deltas_df).groupBy(*LOCATION_KEY).agg(*sum_status_counts())
    )
    summary.replace(
        add_resolution_rate(totals_df.filter("nombre_demandes > 0")), progress=progress
    )


def _patch_collection(
    docs_df: DataFrame,
    location: str,
    progress: WriterProgress,
    summary: Table | None = None,
) -> None:
    collection = open_collection(docs_df.sparkSession, location)
    versions_df = with_stored_versions(
        docs_df, collection.lookup(docs_df, schemas.TRACKED_COLLECTION)
    )
    regular_df, hot_keys_df = (
        apply_patches(df, overwrite=False) for df in partition_by_key(versions_df)
    )
    patched_df = regular_df.union(hot_keys_df)
    if summary:
        patched_df = materialize(patched_df)
        # Update the summary first: a retried batch still needs the old documents to retract their counts.
        _update_rates(
            summary,
            versions_df.filter("feed_id is null").select("_id", canonical_doc()),
            patched_df,
            progress,
        )
    collection.upsert(patched_df.filter("changed").drop("changed"), progress=progress)


def stream_load_files(
    uploads_df: DataFrame,
    collection: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
    landing: str | None = None,
) -> StreamingQuery:
    """Load files into the collection as they arrive, appending rejected files to the ``quarantine`` table.

    The stream emits no rows for zero-length files. Pass the ``landing`` directory to quarantine those too.
    Files that were withdrawn from the collection are skipped.
    """

    def load_batch(batch_df: DataFrame, progress: WriterProgress) -> None:
        parsed_df = materialize(
            intake.read_json_array(without_withdrawn(batch_df, collection))
        )
        rejected_df = intake.rejected_files(parsed_df)
        quarantine_table = Table(batch_df.sparkSession, quarantine)
        if (
            landing
            and not (
                empty_files_df := empty_uploads(batch_df.sparkSession, landing)
            ).isEmpty()
        ):
            unreported_df = empty_files_df.join(
                quarantine_table.read(or_empty=rejected_df.schema),
                "file_id",
                "left_anti",
            )
            rejected_df = rejected_df.union(
                intake.rejected_files(intake.read_json_array(unreported_df))
            )
        quarantine_table.append(rejected_df, progress)
        _patch_collection(intake.select_documents(parsed_df), collection, progress)

    return for_each_batch(uploads_df, load_batch, checkpoint, every)


def stream_upsert_feed(
    feed_df: DataFrame,
    collection: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
    summary: str | None = None,
) -> StreamingQuery:
    """Upsert a document feed into the collection, appending rows that aren't JSON objects to ``quarantine``.

    If given, the ``summary`` table is maintained as the collection's summary by service and commune. The two
    must be in sync at the start: both empty, or both published by a daily run.
    """

    def upsert_batch(batch_df: DataFrame, progress: WriterProgress) -> None:
        keyed_df = materialize(intake.add_delivery_keys(batch_df))
        Table(batch_df.sparkSession, quarantine).append(
            keyed_df.filter("_id is null").select(*batch_df.columns), progress
        )
        docs_df = keyed_df.filter("_id is not null").select(
            "_id", "members", *intake.FEED_ORDER
        )
        _patch_collection(
            docs_df,
            collection,
            progress,
            Table(batch_df.sparkSession, summary) if summary else None,
        )

    return for_each_batch(feed_df, upsert_batch, checkpoint, every)
