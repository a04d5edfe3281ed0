"""Audits for silent side effects of the upsert: key collisions, erased fields and stale statuses.

Each audit compares individual deliveries with the merged document they produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, desc, expr, struct

from civicdesk.operators.harmonize import (
    FIELD_MAPPING,
    candidate_values,
    harmonize,
    unpack_documents,
)
from civicdesk.operators.intake import FEED_ORDER, add_delivery_keys
from civicdesk.operators.upsert import canonical_doc, collapse_batch
from civicdesk.sources.scratch import materialize

_HAS_REQUIRED_FIELDS = "type is not null and date is not null"


def _extract_keyed_documents(feed: DataFrame) -> DataFrame:
    return (
        add_delivery_keys(feed)
        .filter("_id is not null")
        .select("_id", *FEED_ORDER, canonical_doc(), "members")
    )


def _harmonize_deliveries(documents: DataFrame) -> DataFrame:
    """Harmonize each delivery independently and add ``stated_statut``, its status with no default applied."""
    fields = unpack_documents(documents.drop("members"))
    with_status = fields.withColumn(
        "stated_statut", coalesce(*candidate_values(fields, FIELD_MAPPING["statut"]))
    )
    return harmonize(with_status, keep=["_id", *FEED_ORDER, "stated_statut"])


def _harmonize_merged_documents(documents: DataFrame) -> DataFrame:
    return harmonize(
        unpack_documents(collapse_batch(documents, FEED_ORDER)), keep=["_id"]
    )


def key_collisions(feed: DataFrame) -> DataFrame:
    """Find keys shared by distinct requests, such as a form's default id. The upsert keeps only one request per key.

    Requests are distinct if their service, commune or day differs. Results are sorted by request count, descending.
    """
    return (
        _harmonize_deliveries(_extract_keyed_documents(feed))
        .filter(_HAS_REQUIRED_FIELDS)
        .withColumn("day", expr("date(left(date, 10))"))
        .groupBy("_id")
        .agg(
            count_distinct(struct("type", "commune", "day")).alias("n_requests"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .filter("n_requests > 1")
        .orderBy(desc("n_requests"), "_id")
    )


def incomplete_requests(feed: DataFrame) -> DataFrame:
    """Find keys whose stored document is dropped during cleaning for a missing type or date, with the ``cause``.

    ``erased`` means a delivery had both fields and a later patch removed one, so it can be recovered
    from the feed. ``never_sent`` means no delivery had both, so the sender must supply the data.
    """
    documents = materialize(_extract_keyed_documents(feed))
    delivery_stats = (
        _harmonize_deliveries(documents)
        .groupBy("_id")
        .agg(
            expr(
                f"if(bool_or({_HAS_REQUIRED_FIELDS}), 'erased', 'never_sent') as cause"
            ),
            count("*").alias("n_deliveries"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    missing_flags = _harmonize_merged_documents(documents).selectExpr(
        "_id", "type is null as lacks_type", "date is null as lacks_date"
    )
    return missing_flags.filter("lacks_type or lacks_date").join(delivery_stats, "_id")


def shadowed_statuses(feed: DataFrame) -> DataFrame:
    """Find keys whose published status differs from the latest reported status.

    This happens when an update uses a different member than the original document, e.g. ``state`` after
    ``status``: both are kept, and the older one takes precedence. A later null has the same effect.
    """
    documents = materialize(_extract_keyed_documents(feed))
    reported = (
        _harmonize_deliveries(documents)
        .filter("stated_statut is not null")
        .groupBy("_id")
        .agg(F.max(struct(*FEED_ORDER, "stated_statut")).alias("last"))
        .selectExpr(
            "_id",
            "last.stated_statut as reported_statut",
            "last.sent_at as reported_at",
        )
    )
    published = _harmonize_merged_documents(documents).selectExpr(
        "_id", "statut as published_statut"
    )
    return published.join(reported, "_id").filter("published_statut != reported_statut")
