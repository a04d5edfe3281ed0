"""Readers and writers for the job-managed document collection and for stores shared with other programs.

Both are read as ``_id`` and ``doc``, where ``doc`` holds the remaining members as canonical JSON.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    map_keys,
    raise_error,
    regexp_extract,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from civicdesk import schemas
from civicdesk.functions.json_fields import parse_object, normalize_for_spark, unescape
from civicdesk.functions.json_text import TEXT, canonical_object, object_members
from civicdesk.sources.tables import DEFAULT_BUCKETS, KeyedTable, Table


def open_collection(spark: SparkSession, location: str) -> KeyedTable:
    """Open the collection at ``location``, whose schema is ``schemas.TRACKED_COLLECTION``."""
    return KeyedTable(spark, location, ["_id"])


def canonicalize_documents(docs_df: DataFrame) -> DataFrame:
    """Return ``_id, doc`` rows with canonical JSON. A doc that isn't a JSON object becomes ``{}``."""
    return docs_df.select(
        "_id", coalesce(canonical_object("doc", without="_id"), lit("{}")).alias("doc")
    )


def import_collection(
    docs_df: DataFrame, location: str, n_buckets: int = DEFAULT_BUCKETS
) -> KeyedTable:
    """Create or reset a collection from exported ``_id, doc`` rows. Use about ten buckets per gigabyte of Parquet."""
    tracked_df = canonicalize_documents(docs_df).to(
        StructType.fromDDL(schemas.TRACKED_COLLECTION)
    )
    return open_collection(docs_df.sparkSession, location).reset(tracked_df, n_buckets)


def read_documents(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, str],
    schema: str | None = schemas.REQUEST_DOCS,
) -> DataFrame:
    """Read documents from any Spark source, such as ``json``, ``parquet`` or a database connector.

    The default schema is the union of all known source schemas. This avoids schema inference, which takes
    an extra pass over the data and can miss rare fields when sampling. Pass ``None`` to infer the schema.
    """
    return spark.read.load(format=source_format, schema=schema, **options)


def read_store(
    spark: SparkSession, store_format: str, options: Mapping[str, str]
) -> DataFrame:
    """Read ``_id, doc`` rows from a document store, failing fast if it is unreachable.

    The ``json`` format reads a JSON Lines directory losslessly. Connectors return typed columns, in which
    null and missing members are indistinguishable.
    """
    if store_format == "json":
        return canonicalize_documents(read_json_lines(spark, options["path"]))
    typed_df = read_documents(spark, store_format, options, schema=None)
    return canonicalize_documents(
        typed_df.selectExpr("string(_id) as _id", "to_json(struct(*)) as doc")
    )


def write_documents(
    docs_df: DataFrame, store_format: str, options: Mapping[str, str]
) -> None:
    """Write canonical ``_id, doc`` rows to a store as native documents with top-level members.

    The ``json`` format overwrites the directory. Other formats use append mode, which document database connectors
    treat as an upsert by ``_id``. The connector receives one column per member name, holding JSON text or null for
    a missing member, so ``options`` must configure it to parse JSON values and skip nulls.
    """
    if store_format == "json":
        Table(docs_df.sparkSession, options["path"], "text").replace(
            docs_df.select(_to_json_line())
        )
        return
    members_df = docs_df.select("_id", object_members("doc").alias("members"))
    member_names = members_df.select(
        explode(map_keys("members")).alias("name")
    ).distinct()
    member_names = sorted(member_names.select("name", unescape(col("name"))).collect())
    quoted_id = regexp_extract(to_json(array("_id")), r"(?s)\[(.*)]", 1).alias("_id")
    member_columns = [
        col("members")[escaped].alias(name) for escaped, name in member_names
    ]
    members_df.select(quoted_id, *member_columns).write.save(
        format=store_format, mode="append", **options
    )


def _to_json_line() -> Column:
    id_json = to_json(struct("_id"))
    merged_json = concat(
        left(id_json, length(id_json) - 1), lit(","), expr("substr(doc, 2)")
    )
    return when(col("doc") == "{}", id_json).otherwise(merged_json).alias("value")


def export_json_lines(docs_df: DataFrame, location: str) -> None:
    """Write ``_id, doc`` rows to a new directory as JSON Lines, for import into a document database."""
    docs_df.select(_to_json_line()).write.text(location)


def read_json_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read ``_id, doc`` rows from a JSON Lines database export. A line without an ``_id`` fails the job."""
    df = spark.read.text(location).filter("trim(value) != ''").toDF("doc")
    parsed_id = parse_object(col("simple"), {"_id": "string"})["_id"]
    key = coalesce(parsed_id, raise_error("a line is not an object with an _id"))
    return df.withColumn(
        "simple", normalize_for_spark(col("doc"), {"_id": TEXT})
    ).select(key.alias("_id"), "doc")
