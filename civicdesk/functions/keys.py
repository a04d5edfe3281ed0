"""Derive the key under which a document is stored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, struct, when

from civicdesk.functions.json_fields import unescape

# Canonical JSON values of ``_id`` that are treated as missing.
BLANK_IDS = ("null", '""', "0", "false", "[]", "{}")

# The key that existing collections use when ``event.id`` or ``request_id`` is an explicit null.
NULL_ID_KEY = "None"


def _json_to_key(value: Column) -> Column:
    """Convert canonical JSON to a key: unquote strings, map JSON null to null and leave other values unchanged."""
    unquoted = value.substr(lit(2), length(value) - 2)
    return when(value.startswith('"'), unescape(unquoted)).when(value != "null", value)


def content_hash(document: Column) -> Column:
    """Return the hash from a ``split_object`` struct. Identical documents share it regardless of serialization."""
    return document["content_hash"]


def document_key(document: Column) -> Column:
    """Derive ``struct<doc_key, key_source>`` from a ``split_object`` struct.

    A non-blank ``_id`` takes precedence, then ``event.id``, then ``request_id``. Documents with none
    of these are keyed by content hash, so that resending one does not create a duplicate.
    """
    members = document["members"]
    doc_id = members["_id"]
    event_id = document["event_id"]
    request_id = members["request_id"]

    def build_key(source: str, identifier: Column) -> Column:
        return struct(
            coalesce(identifier, lit(NULL_ID_KEY)).alias("doc_key"),
            lit(source).alias("key_source"),
        )

    return (
        when(~doc_id.isin(*BLANK_IDS), build_key("_id", _json_to_key(doc_id)))
        .when(event_id.isNotNull(), build_key("event.id", _json_to_key(event_id)))
        .when(request_id.isNotNull(), build_key("request_id", _json_to_key(request_id)))
        .when(document.isNotNull(), build_key("hash", content_hash(document)))
    )
