"""Parse uploaded files and feed deliveries into keyed documents and their JSON members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline_outer

from civicdesk.functions.json_text import chunk_array, split_array, split_object
from civicdesk.functions.keys import content_hash, document_key
from civicdesk.operators.json_shapes import with_array_check
from civicdesk.operators.skew import evaluate_once, ensure_min_parallelism

# Sort keys that define the order in which documents are applied.
UPLOAD_ORDER = ("received_at", "file_id", "pos")
FEED_ORDER = ("sent_at", "feed_id")

ACCEPTED_VERDICTS = ("ok", "empty")

MAX_PIECE_BYTES = 1 << 20

_VERDICT_SQL = """
    case when parsed is null then 'not_array'
         when parsed.n_elements = 0 then 'empty'
         when parsed.first_bad_pos is not null then 'bad_element'
         else 'ok' end as verdict
"""


def is_accepted() -> Column:
    """Check whether a file's ``verdict`` allows it to be loaded."""
    return col("verdict").isin(*ACCEPTED_VERDICTS)


def check_upload_files(uploads_df: DataFrame) -> DataFrame:
    """Validate each file without loading it, reporting its ``verdict``, size and first non-object position."""
    checked_df = with_array_check(
        ensure_min_parallelism(uploads_df, "file_id"), "content"
    )
    return checked_df.selectExpr(
        "file_id", _VERDICT_SQL, "parsed.*", "bigint(octet_length(content)) as n_bytes"
    )


def _split_large_uploads(uploads_df: DataFrame, file_columns: list[str]) -> DataFrame:
    """Split large files into chunks and repartition them to balance parsing across tasks."""
    is_large = f"octet_length(content) > {MAX_PIECE_BYTES}"
    uploads_df = uploads_df.withColumn(
        "start",
        expr("coalesce(first_pos, 0)" if "first_pos" in uploads_df.columns else "0"),
    )
    small_files_df = ensure_min_parallelism(uploads_df, "file_id").filter(
        f"({is_large}) is not true"
    )
    exploded_chunks = inline_outer(chunk_array("content", MAX_PIECE_BYTES))
    chunks_df = uploads_df.filter(is_large).select(
        *file_columns, "start", exploded_chunks
    )
    chunks_df = chunks_df.selectExpr(
        *file_columns, "start + first_pos as first_pos", "content"
    )
    repartitioned_df = chunks_df.repartition(
        uploads_df.sparkSession.sparkContext.defaultParallelism, "file_id", "first_pos"
    )
    return small_files_df.selectExpr(
        *file_columns, "start as first_pos", "content"
    ).union(repartitioned_df)


def read_json_array(uploads_df: DataFrame) -> DataFrame:
    """Return one row per document, with the file columns, ``verdict``, ``pos``, key ``_id`` and ``members``.

    A file is accepted or rejected as a whole. A file with no documents keeps a row with its
    ``content`` and a null ``pos``, so that a single parse accounts for every file.
    """
    file_columns = [
        name for name in uploads_df.columns if name not in ("content", "first_pos")
    ]
    return (
        _split_large_uploads(uploads_df, file_columns)
        .withColumn("parsed", split_array("content"))
        .selectExpr("*", _VERDICT_SQL)
        .withColumn("content", expr("if(verdict = 'ok', null, content)"))
        .selectExpr("*", "posexplode_outer(parsed.documents) as (pos, document)")
        .withColumn("_id", document_key(col("document"))["doc_key"])
        .selectExpr(
            *file_columns,
            "content",
            "verdict",
            "first_pos + pos as pos",
            "_id",
            "document.members",
        )
    )


def rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that ``read_json_array`` rejected, with their content and verdict."""
    return parsed_df.filter(~is_accepted()).drop("pos", "_id", "members")


def select_documents(parsed_df: DataFrame) -> DataFrame:
    """Select the document rows from the output of ``read_json_array``."""
    return parsed_df.filter("pos is not null").select("_id", "members", *UPLOAD_ORDER)


def add_delivery_keys(feed_df: DataFrame, always_hash: bool = False) -> DataFrame:
    """Add the document key ``_id``, ``key_source``, ``content_hash`` and ``members`` to each delivery.

    A delivery that isn't a JSON object gets the key source ``invalid`` and nulls in the other new columns.
    Unless ``always_hash`` is set, only documents that may need a hash as their key are hashed.
    """
    document = col("document")
    return (
        ensure_min_parallelism(feed_df, "feed_id")
        .withColumn("document", evaluate_once(split_object("doc", always_hash)))
        .withColumn("key", evaluate_once(document_key(document)))
        .select(
            *feed_df.columns,
            expr("key.doc_key as _id"),
            expr("coalesce(key.key_source, 'invalid') as key_source"),
            content_hash(document).alias("content_hash"),
            "document.members",
        )
    )
