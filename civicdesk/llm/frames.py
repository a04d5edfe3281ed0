"""Column and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    shiftrightunsigned,
    size,
    split,
    struct,
    translate,
    xxhash64,
)

from civicdesk.operators.skew import fits_broadcast
from civicdesk.sources.scratch import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return (size(split(concat(lit(" "), text, lit(" ")), WHITESPACE_PATTERN)) - 2).cast(
        "long"
    )


def seeded_uniform(seed: int, *values: Column | str) -> Column:
    """Hash the seed and values to a uniform number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *values), 11) / float(1 << 53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that handles null or non-unique ids. Keys sort by id, nulls last; duplicates share a key."""
    row_id = col(id_column)
    return struct(
        row_id.isNull().alias("no_id"),
        row_id.alias("id"),
        xxhash64(text_column).alias("text"),
    )


def materialize_with_join_hint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and hint a broadcast join if its measured size allows, otherwise a sort-merge join."""
    df = materialize(df)
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def filter_by_ids(
    docs: DataFrame, id_column: str, ids: DataFrame, how: str
) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) documents whose id is in ``ids``, using a null-safe join."""
    right_id = unique_column_name(docs, "other_id")
    return docs.join(
        materialize_with_join_hint(ids.toDF(right_id).distinct()),
        col(id_column).eqNullSafe(col(right_id)),
        how,
    )
