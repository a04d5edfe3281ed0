"""Inspect the structure of JSON strings with an unknown schema.

Spark's variant functions handle typical input, with a Python fallback for input they reject or might misparse.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    flatten,
    get,
    isnull,
    lit,
    map_entries,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from civicdesk.functions import json_text
from civicdesk.functions.json_fields import needs_fallback_parser
from civicdesk.operators.skew import evaluate_once

_MAX_NATIVE_DEPTH = 3
# Maps the first two letters of a variant type to its JSON type. All other types are numbers.
_JSON_TYPES = {
    "OB": "object",
    "AR": "array",
    "ST": "string",
    "BO": "boolean",
    "VO": "null",
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once."""
    return transform(array(value), body)[0]


def _parse_variant_strict(text: Column) -> Column:
    """Parse exactly one JSON value as a variant. Spark ignores trailing content, so a hash is appended as a sentinel."""
    with_sentinel = try_parse_json(
        concat(lit("["), text, lit(","), xxhash64(text), lit("]"))
    )
    return _let(
        with_sentinel.try_cast("array<variant>"),
        lambda pair: when(
            get(pair, 1).try_cast("bigint") == xxhash64(text), get(pair, 0)
        ),
    )


def _variant_to_map(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _extract_nested_paths(prefix: Column, parent: Column, max_depth: int) -> Column:
    """Flatten an object's members down to ``max_depth``; return null for non-objects or more deeply nested objects."""

    def flatten_member(member: Column) -> Column:
        path = concat(prefix, member["key"])
        value = member["value"]
        type_names = create_map(
            *(lit(part) for pair in _JSON_TYPES.items() for part in pair)
        )

        def build_path_entries(json_type: Column) -> Column:
            text = when(json_type.isin("string", "number"), value.try_cast("string"))
            entry = array(
                struct(
                    path.alias("field_path"),
                    json_type.alias("json_type"),
                    text.alias("value"),
                )
            )
            if max_depth == 1:
                return when(json_type != "object", entry)
            nested_entries = _extract_nested_paths(
                concat(path, lit(".")), value, max_depth - 1
            )
            return when(json_type != "object", entry).otherwise(
                concat(entry, nested_entries)
            )

        return _let(
            coalesce(type_names[schema_of_variant(value).substr(1, 2)], lit("number")),
            build_path_entries,
        )

    return flatten(transform(map_entries(_variant_to_map(parent)), flatten_member))


def _with_fallback(
    df: DataFrame,
    name: str,
    native_expr: Column,
    fallback: Callable[[Column], Column],
    text: Column,
) -> DataFrame:
    native_df = df.withColumn(name, evaluate_once(native_expr))
    return native_df.withColumn(
        name, coalesce(name, fallback(when(isnull(name), text)))
    )


def with_object_paths(df: DataFrame, column: str) -> DataFrame:
    """Add a ``paths`` column matching the output of ``json_text.object_paths``."""
    text = col(column)
    native_expr = when(
        ~needs_fallback_parser(text),
        _extract_nested_paths(lit(""), _parse_variant_strict(text), _MAX_NATIVE_DEPTH),
    )
    return _with_fallback(df, "paths", native_expr, json_text.object_paths, text)


def with_array_check(df: DataFrame, column: str) -> DataFrame:
    """Add a ``parsed`` column matching the output of ``json_text.check_array``."""

    def validate_elements(elements: Column) -> Column:
        first_bad = array_position(
            transform(elements, lambda element: _variant_to_map(element).isNull()), True
        )
        first_bad_pos = _let(first_bad, lambda pos: when(pos > 0, pos - 1)).alias(
            "first_bad_pos"
        )
        return when(
            elements.isNotNull(),
            struct(size(elements).cast("long").alias("n_elements"), first_bad_pos),
        )

    text = col(column)
    native_expr = _let(
        _parse_variant_strict(text).try_cast("array<variant>"), validate_elements
    )
    return _with_fallback(df, "parsed", native_expr, json_text.check_array, text)
