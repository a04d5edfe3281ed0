"""Bring documents of every shape into the raw zone's one schema, in a single projection."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    inline,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from civicdesk.functions import json_text
from civicdesk.functions.dates import parse_date, parse_epoch
from civicdesk.functions.json_fields import read_fields, simplified
from civicdesk.functions.text import guard_place_name
from civicdesk.operators.skew import evaluate_once

TEXT = "text"
PLACE_NAME = "place name"
EPOCH_SECONDS = "epoch seconds"


class Candidate(NamedTuple):
    """A source field and how it is read: ``TEXT``, ``PLACE_NAME``, ``EPOCH_SECONDS`` or a date format."""

    path: str
    form: str = TEXT

    def read(self, text: Column) -> Column:
        """The field's value as the raw zone holds it, or null if it is unusable."""
        if self.form == TEXT:
            return text
        if self.form == PLACE_NAME:
            return guard_place_name(text)
        if self.form == EPOCH_SECONDS:
            return parse_epoch(text.try_cast("bigint")).cast("string")
        return parse_date(text, self.form).cast("timestamp_ntz").cast("string")


FieldMapping = Mapping[str, Sequence[Candidate]]

# The source fields of each harmonized column, in order of precedence.
FIELD_MAPPING: FieldMapping = {
    "id": (
        Candidate("event.id"),
        Candidate("request_id"),
        Candidate("_id"),
        Candidate("ref"),
        Candidate("id"),
    ),
    "type": (
        Candidate("event.payload.type"),
        Candidate("type"),
        Candidate("type_demande"),
        Candidate("service"),
        Candidate("category"),
        Candidate("service_type"),
    ),
    "commune": (
        Candidate("event.payload.commune"),
        Candidate("city"),
        Candidate("location.commune"),
        Candidate("localisation", PLACE_NAME),
    ),
    "quartier": (
        Candidate("event.payload.quartier"),
        Candidate("district"),
    ),
    "date": (
        Candidate("event.timestamp", EPOCH_SECONDS),
        Candidate("created_at", "dd/MM/yyyy"),
        Candidate("date_creation", "yyyy-MM-dd"),
        Candidate("event_date", "yyyy/MM/dd"),
        Candidate("created", "yyyy-MM-dd"),
        Candidate("date_signalement", "yyyy-MM-dd"),
    ),
    "statut": (
        Candidate("status"),
        Candidate("statut"),
        Candidate("state"),
    ),
}

# What a column holds when no source field is usable, and the source label of collection documents.
DEFAULTS = {"statut": "ouverte"}
DEFAULT_SOURCE = "mongodb"


def source_paths(mapping: FieldMapping = FIELD_MAPPING) -> list[str]:
    """Every dotted path that the mapping reads."""
    return [
        candidate.path for candidates in mapping.values() for candidate in candidates
    ]


def _type_at(schema: StructType, path: str) -> DataType | None:
    data_type = schema
    for name in path.split("."):
        if not isinstance(data_type, StructType) or name not in data_type.names:
            return None
        data_type = data_type[name].dataType
    return data_type


def extract_paths(documents: DataFrame, paths: Iterable[str]) -> dict[str, Column]:
    """Each dotted path as text: nested values as JSON, and null where the schema lacks the path."""

    def extract(path: str) -> Column:
        data_type = _type_at(documents.schema, path)
        if data_type is None:
            return lit(None).cast("string")
        if isinstance(data_type, StructType | ArrayType | MapType):
            return to_json(path)
        return (
            col(path) if isinstance(data_type, StringType) else col(path).cast("string")
        )

    return {path: extract(path) for path in paths}


def candidate_values(
    documents: DataFrame, candidates: Sequence[Candidate]
) -> list[Column]:
    """What each candidate would put in its column; null where it is absent or unusable."""
    fields = extract_paths(documents, (candidate.path for candidate in candidates))
    return [candidate.read(fields[candidate.path]) for candidate in candidates]


def field_readings(documents: DataFrame, candidates: Sequence[Candidate]) -> DataFrame:
    """``_id, field_path, sent, value`` for each candidate that a document has; ``value`` is null if it is unusable."""
    fields = extract_paths(documents, (candidate.path for candidate in candidates))
    readings = [
        struct(
            lit(path).alias("field_path"),
            fields[path].alias("sent"),
            value.alias("value"),
        )
        for (path, _), value in zip(
            candidates, candidate_values(documents, candidates), strict=True
        )
    ]
    return documents.select("_id", inline(array(*readings))).filter("sent is not null")


def resolve(
    documents: DataFrame, target: str, mapping: FieldMapping = FIELD_MAPPING
) -> Column:
    """One harmonized column: its first usable candidate, unchanged. An empty string is a value."""
    return coalesce(
        *candidate_values(documents, mapping[target]), lit(DEFAULTS.get(target))
    )


def add_coordinates(rows: DataFrame) -> DataFrame:
    """Add the coordinate columns, which no document shape has a field for."""
    return rows.selectExpr("*", "double(null) as latitude", "double(null) as longitude")


def add_lineage(
    rows: DataFrame, source: str = DEFAULT_SOURCE, run_time: datetime | None = None
) -> DataFrame:
    """Record where the rows came from and when; the time defaults to that of the query."""
    ingested_at = lit(run_time) if run_time else current_timestamp()
    return rows.withColumns(
        {"source_donnees": lit(source), "date_ingestion": ingested_at}
    )


def harmonize(
    documents: DataFrame,
    mapping: FieldMapping = FIELD_MAPPING,
    source: str = DEFAULT_SOURCE,
    run_time: datetime | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One raw zone row per document, after the columns named in ``keep``. No document is dropped."""
    resolved = documents.select(
        *keep,
        *(resolve(documents, target, mapping).alias(target) for target in mapping),
    )
    return add_lineage(add_coordinates(resolved), source, run_time).selectExpr(
        *keep,
        "id",
        "type",
        "commune",
        "quartier",
        "date",
        "latitude",
        "longitude",
        "statut",
        "source_donnees",
        "date_ingestion",
    )


def unpack_documents(
    stored: DataFrame, mapping: FieldMapping = FIELD_MAPPING
) -> DataFrame:
    """Turn the canonical JSON ``doc`` beside an ``_id`` into the columns that ``harmonize`` reads.

    Epoch seconds count only as a JSON integer; any other value that isn't a string is read as its JSON text.
    """
    types = {
        candidate.path: "bigint" if candidate.form == EPOCH_SECONDS else "string"
        for candidates in mapping.values()
        for candidate in candidates
        if candidate.path != "_id"
    }
    members = dict.fromkeys(path.partition(".")[0] for path in types)
    others = [name for name in stored.columns if name != "doc"]
    forms = {
        path: json_text.INTEGER if kind == "bigint" else json_text.TEXT
        for path, kind in types.items()
    }
    parsed = stored.select(
        *others,
        evaluate_once(read_fields(simplified(col("doc"), forms), types)).alias("doc"),
    )
    return parsed.selectExpr(*others, *(f"doc.`{member}`" for member in members))
