"""Exact deduplication that handles heavily duplicated texts separately to avoid partition skew.

A Misra-Gries summary, built per task and merged, finds every digest whose share of rows may exceed ``support``.
An exact count verifies these candidates and selects the id to keep for each. There are at most ``1 / support``
heavy hitters, so they are broadcast and their duplicates resolved map-side. Only the other digests are shuffled.

Texts are compared after collapsing each run of ASCII whitespace to one space. Null is treated as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, regexp_replace, sha2

from civicdesk.llm.frames import WHITESPACE_PATTERN, unique_column_name, text_or_empty
from civicdesk.sources.scratch import materialize

HEAVY_HITTER_SUPPORT = 0.001


def text_digest(text_column: str) -> Column:
    """Return the SHA-256 of the full normalized text as lowercase hex."""
    return sha2(
        regexp_replace(text_or_empty(text_column), WHITESPACE_PATTERN, " "), 256
    )


def _compute_digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return materialize(
        docs.select(
            col(id_column).alias("id"), text_digest(text_column).alias("digest")
        )
    )


def _group_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.min("id").alias("keep_id"), count("*").alias("group_size")
    )


def find_heavy_hitters(
    digests: DataFrame, support: float = HEAVY_HITTER_SUPPORT
) -> DataFrame:
    """Return ``digest, keep_id, group_size`` for digests whose exact share of ``id, digest`` rows exceeds ``support``."""
    # freqItems builds a Misra-Gries summary of 1 / support counters. Coalesce to merge only one summary per core.
    summary = digests.coalesce(
        digests.sparkSession.sparkContext.defaultParallelism
    ).freqItems(["digest"], support)
    candidates = summary.select(explode("digest_freqItems").alias("digest"))
    counts = _group_by_digest(
        digests.join(broadcast(candidates), "digest", "left_semi")
    )
    return materialize(counts.filter(col("group_size") > support * digests.count()))


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    support: float = HEAVY_HITTER_SUPPORT,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``; other columns are not read.

    Texts are compared in full, and the smallest id in each group is kept, with nulls last. Identical rows are
    indistinguishable, so they are all counted and get the same values. Empty input returns no rows.
    """
    digests = _compute_digests(docs, id_column, text_column)
    heavy_hitters = broadcast(find_heavy_hitters(digests, support))
    unskewed = digests.join(heavy_hitters, "digest", "left_anti")
    marked = digests.join(heavy_hitters, "digest").unionByName(
        unskewed.join(_group_by_digest(unskewed).hint("merge"), "digest")
    )
    return marked.select(
        col("id").alias(id_column),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    support: float = HEAVY_HITTER_SUPPORT,
) -> DataFrame:
    """Return one full row per distinct text, chosen from those that ``mark_exact_duplicates`` marks as kept."""
    digest_column = unique_column_name(docs, "digest")
    temp_column = unique_column_name(docs, "winner")
    heavy_hitters = find_heavy_hitters(
        _compute_digests(docs, id_column, text_column), support
    ).select("digest", "keep_id")
    candidates = (
        docs.withColumn(digest_column, text_digest(text_column))
        .join(
            broadcast(heavy_hitters.toDF(digest_column, temp_column)),
            digest_column,
            "left",
        )
        .filter(col(temp_column).isNull() | (col(temp_column) == col(id_column)))
    )
    row_number = F.row_number().over(
        Window.partitionBy(digest_column).orderBy(col(id_column).asc_nulls_last())
    )
    return (
        candidates.withColumn(temp_column, row_number)
        .filter(col(temp_column) == 1)
        .drop(digest_column, temp_column)
    )
