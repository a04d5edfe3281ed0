"""Keyed upsert that merges documents by top-level JSON member.

Applying documents sequentially is equivalent to last-write-wins on each top-level member: an absent
member is left unchanged, an explicit null overwrites, and a nested object is replaced entirely.
This is an aggregation over (key, member), so it is independent of execution order, and partial
aggregation reduces a hot key to one row per member before the shuffle. Other keys have too few documents
to benefit, so ``partition_by_key`` shuffles them before exploding, which makes the shuffle several times
smaller. Singletons (documents with a unique key, which covers most new ones) are never exploded.

Input documents have ``_id``, ``members`` and the ``order`` columns. Stored documents have
null order columns, so they sort first.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    lag,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
)

from civicdesk import schemas
from civicdesk.functions.json_fields import unescape
from civicdesk.functions.json_text import object_members
from civicdesk.operators.intake import UPLOAD_ORDER, is_accepted
from civicdesk.operators.ordered import OrderedGroups, lag_value, running_sum
from civicdesk.operators.skew import (
    MAX_BROADCAST_BYTES,
    prepare_join_keys,
    build_key_filter,
    split_hot_keys,
)
from civicdesk.session import run_concurrently
from civicdesk.sources.scratch import materialize

# Above this many documents per key, shuffling pre-aggregated members can be cheaper than shuffling documents.
MAX_GATHERED = 8
# Each task sorts exploded member rows, which use many times more memory than the JSON text.
_TEXT_BYTES_PER_TASK = 4 << 20


class DocumentVersions(NamedTuple):
    """A load's new and stored documents (``every``), split into ``lone`` (singletons), ``gathered`` and ``hot``.

    ``shuffled`` is the output of the single underlying shuffle, for callers that read the subsets more than once.
    """

    every: DataFrame
    lone: DataFrame
    gathered: DataFrame
    hot: DataFrame
    shuffled: DataFrame


def with_members(stored: DataFrame) -> DataFrame:
    """Add a ``members`` map parsed from each collection row's ``doc``."""
    return stored.withColumn("members", object_members("doc"))


def with_stored_versions(batch: DataFrame, matched_stored: DataFrame) -> DataFrame:
    """Union the materialized ``batch`` with ``matched_stored``, the collection rows that match its keys."""
    return batch.unionByName(
        materialize(with_members(matched_stored).drop("doc")), allowMissingColumns=True
    )


def partition_by_key(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``versions`` into non-hot rows, repartitioned by key, and unshuffled hot-key rows.

    Aggregations and windows over the non-hot members need no further shuffle. The partition count is set
    explicitly because Spark would size the partitions before the documents are exploded.
    """
    spark = versions.sparkSession
    size_df = versions.selectExpr("coalesce(sum(octet_length(string(members))), 0)")
    (non_hot, hot), (n_bytes,) = run_concurrently(
        spark, lambda: split_hot_keys(versions, "_id", MAX_GATHERED), size_df.first
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_bytes // _TEXT_BYTES_PER_TASK + 1
    )
    return non_hot.repartition(n_partitions, "_id"), hot


def split_singletons(
    batch: DataFrame, matched_stored: DataFrame, key_bytes: int
) -> DocumentVersions:
    """Union new and stored documents as in ``with_stored_versions`` and separate those whose key occurs once.

    ``key_bytes``, the measured size of the batch's keys, is an upper bound on the size of the duplicate keys. If they
    can be broadcast, singletons are not shuffled. Otherwise singletons are identified after repartitioning by key.
    """
    if key_bytes > MAX_BROADCAST_BYTES:
        versions = with_stored_versions(batch, matched_stored)
        partitioned, hot = partition_by_key(versions)
        flagged = partitioned.withColumn(
            "is_lone", expr("count(*) over (partition by _id) = 1")
        )
        singletons, multi_version = (
            flagged.filter(predicate).drop("is_lone")
            for predicate in ("is_lone", "not is_lone")
        )
        return DocumentVersions(
            versions, singletons, multi_version, materialize(hot), shuffled=flagged
        )
    versions = batch.unionByName(
        with_members(matched_stored).drop("doc"), allowMissingColumns=True
    )
    duplicate_keys = (
        versions.groupBy("_id")
        .count()
        .filter("count > 1")
        .selectExpr("_id as shared_id")
    )
    flagged = materialize(
        versions.join(
            prepare_join_keys(duplicate_keys, key_bytes),
            expr("_id = shared_id"),
            "left",
        )
    )
    singletons, multi_version = (
        flagged.filter(predicate).drop("shared_id")
        for predicate in ("shared_id is null", "shared_id is not null")
    )
    partitioned, hot = partition_by_key(multi_version)
    return DocumentVersions(
        flagged.drop("shared_id"),
        singletons,
        partitioned,
        materialize(hot),
        shuffled=partitioned,
    )


def explode_member_writes(
    documents: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode each member except ``_id`` into a row of ``_id, name, value`` and ``passthrough_cols``.

    Each document also emits a sentinel row with a null name, so that a document with no
    members still creates its key.
    """
    entries = "array_append(map_entries(members), named_struct('key', string(null), 'value', ''))"
    writes = documents.selectExpr(
        "_id", *passthrough_cols, f"inline({entries}) as (name, value)"
    )
    return writes.filter("name is distinct from '_id'")


def _serialize_object(members: Column) -> Column:
    return concat(lit("{"), array_join(sort_array(members)["text"], ","), lit("}"))


def _serialize_member(name: Column, value: Column) -> Column:
    return struct(
        unescape(name).alias("name"),
        concat(lit('"'), name, lit('":'), value).alias("text"),
    )


def assemble_doc() -> Column:
    """Aggregate a key's member rows, one per name, into its canonical JSON text."""
    return _serialize_object(collect_list(_serialize_member(col("name"), col("value"))))


def canonical_doc() -> Column:
    """Serialize a single document's ``members``, excluding ``_id``, to a canonical JSON ``doc`` column."""
    entries = expr("filter(map_entries(members), entry -> entry.key != '_id')")
    return _serialize_object(
        transform(
            entries, lambda entry: _serialize_member(entry["key"], entry["value"])
        )
    ).alias("doc")


def with_stamp(documents: DataFrame) -> DataFrame:
    """Add a version stamp (``schemas.STAMP``) to uploaded or feed documents; stored documents get null."""
    if "feed_id" in documents.columns:
        fields = "sent_at, feed_id, null, 0"
    elif dict(documents.dtypes)["file_id"] == "string":
        fields = "received_at, null, file_id, pos"
    else:
        fields = "received_at, file_id, null, pos"
    stamp_sql = f"if({fields.partition(',')[0]} is null, null, cast(struct({fields}) as {schemas.STAMP}))"
    return documents.withColumn("stamp", expr(stamp_sql))


def build_new_documents(singletons: DataFrame) -> DataFrame:
    """Build collection rows for uploaded documents whose key occurs only once."""
    stamps = expr(
        "transform_values(map_filter(members, (name, value) -> name != '_id'), (name, value) -> stamp)"
    )
    null_delivery_cols = expr("bigint(null) as n_deliveries"), expr(
        "timestamp(null) as last_sent_at"
    )
    return with_stamp(singletons).select(
        "_id", canonical_doc(), stamps.alias("stamps"), *null_delivery_cols
    )


def apply_patches(versions: DataFrame, overwrite: bool) -> DataFrame:
    """Merge ``versions``, from ``with_stored_versions``, into collection rows with a ``changed`` flag.

    With ``overwrite``, any new value replaces the stored member. Otherwise it needs a later version stamp.
    """
    is_new = "stamp is not null"
    from_feed = "feed_id" in versions.columns
    writes = explode_member_writes(
        with_stamp(versions), ["stamp", "stamps", "n_deliveries", "last_sent_at"]
    ).selectExpr(
        "_id",
        "name",
        f"{is_new} as is_new",
        "struct(coalesce(stamp, stamps[name]) as stamp, value) as version",
        f"if(name is null, coalesce(n_deliveries, if({from_feed} and {is_new}, 1, null)), null) as n_deliveries",
        f"if(name is null, coalesce(last_sent_at, if({from_feed}, stamp.at, null)), null) as last_sent_at",
    )
    delivery_aggs = expr("sum(n_deliveries) as n_deliveries"), expr(
        "max(last_sent_at) as last_sent_at"
    )
    return (
        writes.groupBy("_id", "name")
        .agg(
            expr("max(if(is_new, version, null)) as new"),
            expr("max(if(is_new, null, version)) as old"),
            *delivery_aggs,
        )
        .selectExpr("*", f"{'coalesce' if overwrite else 'greatest'}(new, old) as last")
        .select("*", "last.*")
        .groupBy("_id")
        .agg(
            assemble_doc().alias("doc"),
            expr(
                "map_from_entries(collect_list(struct(name, stamp)) filter (where name is not null)) as stamps"
            ),
            *delivery_aggs,
            expr(
                f"bool_or(if(name is null, old is null or {from_feed}, last is distinct from old)) as changed"
            ),
        )
    )


def collapse_batch(
    documents: DataFrame, order: Sequence[str] = UPLOAD_ORDER
) -> DataFrame:
    """Merge each key's documents into one ``_id, doc`` row, keeping the latest value of each member."""
    return (
        explode_member_writes(documents, order)
        .groupBy("_id", "name")
        .agg(max_by("value", struct(*order)).alias("value"))
        .groupBy("_id")
        .agg(assemble_doc().alias("doc"))
    )


def upsert_documents(
    current: DataFrame, batch: DataFrame, order: Sequence[str] = UPLOAD_ORDER
) -> DataFrame:
    """Return ``_id, doc`` for the keys that ``batch`` inserts or patches in the ``current`` collection."""
    matched_stored = current.transform(build_key_filter(batch.select("_id")))
    return collapse_batch(with_stored_versions(batch, matched_stored), order)


def compute_member_changes(
    versions: DocumentVersions, order: Sequence[str] = UPLOAD_ORDER
) -> DataFrame:
    """Return the member writes that differ from the previous value, with the ``old_value`` they replace.

    A null name marks the insert of a new key. ``versions`` comes from ``split_singletons``; singletons are excluded.
    """
    member_key = ["_id", "name"]
    window = Window.partitionBy(*member_key).orderBy(*order)
    non_hot_history = explode_member_writes(versions.gathered, order).withColumn(
        "old_value", lag("value").over(window)
    )
    hot_groups = OrderedGroups(
        explode_member_writes(versions.hot, order), member_key, order
    )
    history = non_hot_history.unionByName(
        hot_groups.annotate(old_value=lag_value(col("value")))
    )
    return history.filter(
        f"{order[-1]} is not null and value is distinct from old_value"
    )


def upsert_metrics(
    parsed: DataFrame, singletons: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count the documents read, inserted, matched and modified (a subset of matched) per ``read_json_array`` file.

    All ``singletons`` are inserts; ``changes`` is the ``compute_member_changes`` output for the other documents.
    """
    read_counts = parsed.groupBy(
        "file_id", "received_at", is_accepted().alias("accepted")
    ).agg(count("pos").alias("n_read"))
    write_counts = (
        changes.groupBy("file_id", "pos")
        .agg(expr("bool_or(name is null) as inserts"))
        .union(singletons.selectExpr("file_id", "pos", "true"))
        .groupBy("file_id")
        .agg(
            expr("count_if(inserts) as n_inserted"),
            expr("count_if(not inserts) as n_modified"),
        )
    )
    counts = read_counts.join(write_counts, "file_id", "left").fillna(
        0, ["n_inserted", "n_modified"]
    )
    return counts.selectExpr(
        "file_id",
        "received_at",
        "accepted",
        "n_read",
        "n_inserted",
        "n_read - n_inserted as n_matched",
        "n_modified",
    )


def add_collection_size(metrics: DataFrame, n_stored_before: int) -> DataFrame:
    """Add ``n_stored``, the number of keys after each file, to the output of ``upsert_metrics``."""
    ordered_files = OrderedGroups(materialize(metrics), [], ["received_at", "file_id"])
    running_totals = ordered_files.annotate(n_stored=running_sum(col("n_inserted")))
    return running_totals.withColumn("n_stored", col("n_stored") + n_stored_before)


def change_log(changes: DataFrame) -> DataFrame:
    """Return the members each document added or changed in an existing request, with values as canonical JSON."""
    inserts = changes.filter("name is null").select("file_id", "pos")
    return changes.join(inserts, ["file_id", "pos"], "left_anti").select(
        "file_id",
        "pos",
        unescape(col("name")).alias("member_name"),
        "_id",
        expr("if(old_value is null, 'added', 'changed') as change_kind"),
        "old_value",
        col("value").alias("new_value"),
    )
