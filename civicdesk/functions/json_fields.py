"""Extract known fields from JSON text with Spark's native parser, accepting standard JSON only.

The native parser reformats floating-point numbers and rejects very deep nesting and very long numbers. The few
inputs that may be affected fall back to ``json_text``; all others are parsed entirely in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    octet_length,
    regexp_count,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)

from civicdesk.functions import json_text

_MAX_NESTING = 990
_UNSAFE_NUMBER_PATTERN = r"[:,\[]\s*+(?:-?\d++[.eE][\d.eE+-]*+|-?\d{19,}+|-0)\s*+[,}\]]"
# Control characters, which Spark escapes differently, and surrogates, which it drops if they are unpaired.
_UNSAFE_ESCAPE_PATTERN = r"\\u(?:00[01]|[dD][89a-fA-F])"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_flawed",
}


def _struct_fields(path_types: Mapping[str, str]) -> list[str]:
    """Convert dotted paths and their types to DDL definitions of nested struct fields."""
    leaf_fields, nested_paths = [], {}
    for path, data_type in path_types.items():
        head, _, rest = path.partition(".")
        if rest:
            nested_paths.setdefault(head, {})[rest] = data_type
        else:
            leaf_fields.append(f"`{head}` {data_type}")
    return leaf_fields + [
        f"`{head}` struct<{', '.join(_struct_fields(children))}>"
        for head, children in nested_paths.items()
    ]


def needs_fallback_parser(text: Column) -> Column:
    """Check whether Spark might misparse the text. False positives inside strings only affect performance."""
    has_unsafe_escape = text.contains("\\u") & text.rlike(_UNSAFE_ESCAPE_PATTERN)
    may_exceed_depth = (octet_length(text) > _MAX_NESTING) & (
        regexp_count(text, lit(r"[\[{]")) > _MAX_NESTING
    )
    return text.rlike(_UNSAFE_NUMBER_PATTERN) | has_unsafe_escape | may_exceed_depth


def normalize_for_spark(text: Column, path_formats: Mapping[str, str]) -> Column:
    """Rewrite JSON text where needed so that Spark parses it losslessly, preserving the values at the given paths."""
    return coalesce(
        json_text.select_paths(when(needs_fallback_parser(text), text), path_formats),
        text,
    )


def _parse_with_sentinel(text: Column, path_types: Mapping[str, str]) -> Column:
    """Parse ``text`` with its hash appended as a sentinel, because Spark ignores trailing content after a value."""
    fields = ", ".join([*_struct_fields(path_types), "_end_mark bigint"])
    wrapped = concat(
        lit('{"_enclosed":['), text, lit(',{"_end_mark":'), xxhash64(text), lit("}]}")
    )
    return from_json(
        wrapped,
        f"_enclosed array<struct<{fields}>>, _flawed string",
        _STRICT_JSON_OPTIONS,
    )


def read_fields(text: Column, path_types: Mapping[str, str]) -> Column:
    """Parse text known to be a JSON object into a struct, given a mapping of dotted paths to types.

    A path that is missing, null or of another type yields null, except that ``string`` returns any
    value as its compact JSON text. Read a path as ``variant`` to check its type.
    """
    return from_json(text, ", ".join(_struct_fields(path_types)), _STRICT_JSON_OPTIONS)


def parse_object(text: Column, path_types: Mapping[str, str]) -> Column:
    """Parse unvalidated text like ``read_fields``, returning null unless it is exactly one JSON object."""

    def unwrap(parsed: Column) -> Column:
        values = parsed["_enclosed"]
        # Spark flags both type mismatches and syntax errors as corrupt records. Reparsing the
        # few flagged records without any typed paths distinguishes the two.
        well_formed = (
            parsed["_flawed"].isNull()
            | _parse_with_sentinel(text, {})["_flawed"].isNull()
        )
        return when(
            (get(values, 1)["_end_mark"] == xxhash64(text)) & well_formed,
            get(values, 0),
        )

    return transform(array(_parse_with_sentinel(text, path_types)), unwrap)[0]


def string_value(value: Column) -> Column:
    """Return a variant as a string if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def number_value(value: Column) -> Column:
    """Return a variant as a double if it is a JSON number, otherwise null."""
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def identifier_value(value: Column) -> Column:
    """Return a variant as a string if it is a non-empty string or a non-zero bigint, otherwise null.

    ``normalize_for_spark`` converts longer integers to strings.
    """
    data_type = schema_of_variant(value)
    text = value.try_cast("string")
    return when(
        when(data_type == "STRING", text != "").otherwise(
            (data_type == "BIGINT") & (text != "0")
        ),
        text,
    )


def unescape(escaped: Column) -> Column:
    """Decode the escape sequences in a JSON string literal, given without its surrounding quotes."""
    literal = concat(lit('"'), escaped, lit('"'))
    return when(escaped.contains("\\"), get_json_object(literal, "$")).otherwise(
        escaped
    )
