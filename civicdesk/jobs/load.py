"""Load uploaded files into the document collection."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from civicdesk import schemas
from civicdesk.operators import intake, upsert
from civicdesk.operators.skew import prepare_join_keys, json_bytes
from civicdesk.operators.summaries import compute_summary_deltas
from civicdesk.session import run_concurrently
from civicdesk.sources.documents import open_collection, read_store, write_documents
from civicdesk.sources.scratch import materialize
from civicdesk.sources.tables import Table
from civicdesk.sources.uploads import read_uploads, without_withdrawn

log = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """Load metrics. Matched documents have an existing key; modified ones also changed the stored document."""

    n_files: int
    n_rejected_files: int
    n_read: int
    n_inserted: int
    n_matched: int
    n_modified: int
    n_stored: int


class Load:
    """Views of the pending upsert of ``uploads`` into a collection. The files are parsed once for all views.

    ``lookup_stored`` returns the collection's rows for a DataFrame of ``_id``; no other stored rows are parsed.
    """

    def __init__(
        self, uploads: DataFrame, lookup_stored: Callable[[DataFrame], DataFrame]
    ):
        self._parsed = materialize(intake.read_json_array(uploads))
        batch = intake.select_documents(self._parsed)
        keys = batch.select("_id")
        stored, (key_bytes,) = run_concurrently(
            keys.sparkSession, lambda: lookup_stored(keys), keys.agg(json_bytes()).first
        )
        self._versions = upsert.split_singletons(batch, stored, key_bytes)

    @contextmanager
    def shuffled_once(self) -> Iterator[None]:
        """Persist the shuffled rows to executor disk so that views computed in this context share one shuffle."""
        try:
            self._versions.shuffled.persist(StorageLevel.DISK_ONLY).count()
            yield
        finally:
            self._versions.shuffled.unpersist()

    def changed_rows(self) -> DataFrame:
        """Return the rows that the files insert or update in a tracked collection."""
        versions = self._versions
        regular_rows, hot_key_rows = (
            upsert.apply_patches(df, overwrite=True)
            for df in (versions.gathered, versions.hot)
        )
        return (
            regular_rows.union(hot_key_rows)
            .filter("changed")
            .drop("changed")
            .union(upsert.build_new_documents(versions.lone))
        )

    def impact(self) -> DataFrame:
        """Return this load's count deltas for the summary by service and commune."""
        before = self._versions.every.filter("pos is null")
        after = self._versions.every
        return compute_summary_deltas(
            upsert.collapse_batch(before), upsert.collapse_batch(after)
        )

    def rejected_files(self) -> DataFrame:
        """Return the files rejected in full, with their content and ``verdict``."""
        return intake.rejected_files(self._parsed)

    def file_counts(self) -> DataFrame:
        """Return the number of documents read, inserted, matched and modified per file."""
        return upsert.upsert_metrics(
            self._parsed,
            self._versions.lone,
            upsert.compute_member_changes(self._versions),
        )

    def totals(self) -> tuple[int, ...]:
        """Return the total and rejected file counts, followed by the sums of ``file_counts``."""
        sum_exprs = [
            f"coalesce(sum({name}), 0)"
            for name in ("n_read", "n_inserted", "n_matched", "n_modified")
        ]
        return tuple(
            self.file_counts()
            .selectExpr("count(*)", "count_if(not accepted)", *sum_exprs)
            .first()
        )

    def file_report(self, n_stored_before: int) -> DataFrame:
        """Return ``file_counts`` with the collection size after each file."""
        return upsert.add_collection_size(self.file_counts(), n_stored_before).drop(
            "received_at"
        )

    def change_log(self) -> DataFrame:
        """Return every member that a document adds or updates in a stored request."""
        return upsert.change_log(upsert.compute_member_changes(self._versions))


def load_documents(
    uploads: DataFrame,
    collection: str,
    quarantine: str | None = None,
    change_log: str | None = None,
) -> LoadCounts:
    """Upsert the uploaded documents into the collection, creating it if it does not exist.

    Only buckets with changed documents are rewritten, so a small load into a large collection stays
    cheap. Reloading the same files writes nothing to the collection, and withdrawn files
    are neither loaded nor counted. If given, the ``quarantine`` and ``change_log`` tables are overwritten with this
    load's rejected files and member changes.
    """
    spark, uploads = uploads.sparkSession, without_withdrawn(uploads, collection)
    table = open_collection(spark, collection)
    load, n_before = run_concurrently(
        spark,
        lambda: Load(
            uploads, lambda keys: table.lookup(keys, schemas.TRACKED_COLLECTION)
        ),
        # Counting plain Parquet reads only the file footers.
        table.recover().read(or_empty=schemas.COLLECTION).count,
    )
    with load.shuffled_once():
        # Write the change log first: once the collection is updated, a retry would compute different changes.
        if change_log:
            Table(spark, change_log).replace(load.change_log())
        totals, *_ = run_concurrently(
            spark,
            load.totals,
            lambda: table.upsert(load.changed_rows()),
            lambda: quarantine
            and Table(spark, quarantine).replace(load.rejected_files()),
        )
    counts = LoadCounts(*totals, n_stored=n_before)
    counts = counts._replace(n_stored=n_before + counts.n_inserted)
    if counts.n_rejected_files:
        log.warning(
            "rejected %d of %d files: not one JSON array of objects",
            counts.n_rejected_files,
            counts.n_files,
        )
    log.info("loaded into %s: %s", collection, counts)
    return counts


def load_into_store(
    uploads: DataFrame,
    store_format: str,
    options: Mapping[str, str],
    quarantine: str | None = None,
) -> DataFrame:
    """Upsert the uploaded documents into an external store; see ``write_documents`` for supported formats.

    Returns the store as read back after the write: ``_id, doc`` and the ``action`` taken (``inserted``, ``updated``
    or ``unchanged``). Fails before reading any file if the store is unreachable.
    """
    spark = uploads.sparkSession
    before = materialize(read_store(spark, store_format, options))
    parsed = materialize(intake.read_json_array(uploads))
    batch = intake.select_documents(parsed)
    rejected = intake.rejected_files(parsed)
    if quarantine:
        Table(spark, quarantine).replace(rejected)
    changes = materialize(
        upsert.upsert_documents(before, batch)
        .join(before.toDF("_id", "old_doc").hint("merge"), "_id", "left")
        .filter("doc is distinct from old_doc")
        .selectExpr(
            "_id", "doc", "if(old_doc is null, 'inserted', 'updated') as action"
        )
    )
    if not changes.isEmpty():
        changed_keys = prepare_join_keys(changes.select("_id"))
        if store_format == "json":
            docs_to_write = before.join(changed_keys, "_id", "left_anti").union(
                changes.drop("action")
            )
        else:
            # A database applies partial updates itself, so send only the members set by the files.
            docs_to_write = materialize(
                upsert.collapse_batch(batch.join(changed_keys, "_id", "left_semi"))
            )
        write_documents(docs_to_write, store_format, options)
    after = materialize(read_store(spark, store_format, options))
    log.info(
        "the store holds %d documents; %d files were rejected",
        after.count(),
        rejected.count(),
    )
    return after.join(changes.drop("doc").hint("merge"), "_id", "left").fillna(
        {"action": "unchanged"}
    )


def load_from(
    spark: SparkSession,
    uploads_location: str,
    collection: str,
    layout: str = "files",
    **output_tables: str | None,
) -> LoadCounts:
    """Run ``load_documents`` on a directory of UTF-8 JSON ``files`` or a Parquet ``table`` of uploads."""
    return load_documents(
        read_uploads(spark, uploads_location, layout), collection, **output_tables
    )
