"""Suggest target columns for unmapped fields by comparing their values with those in the stored collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    inline_outer,
    lit,
    mask,
    posexplode,
    struct,
    when,
)

from civicdesk.functions.text import fold
from civicdesk.operators.harmonize import (
    EPOCH_SECONDS,
    FIELD_MAPPING,
    FieldCandidate,
    FieldMapping,
    harmonize,
    get_source_paths,
    unpack_documents,
)
from civicdesk.operators.json_shapes import with_object_paths
from civicdesk.operators.skew import ensure_min_parallelism
from civicdesk.sources.scratch import materialize

# Categorical columns, and the date formats to try in order of preference.
VOCABULARY_COLUMNS = ("type", "commune", "quartier", "statut")
DATE_FORMS = (
    "yyyy-MM-dd",
    "dd/MM/yyyy",
    "yyyy/MM/dd",
    "dd-MM-yyyy",
    "dd.MM.yyyy",
    "MM/dd/yyyy",
    "yyyyMMdd",
    EPOCH_SECONDS,
)

# Any small number parses as epoch seconds, so a parsed date only counts if it falls in this range.
PLAUSIBLE_YEARS = ("1990", "2100")


def _id_pattern(column: str) -> Column:
    return mask(column, lit("A"), lit("A"), lit("9"))


def _build_value_weights(stored: DataFrame, mapping: FieldMapping) -> DataFrame:
    """Return ``clue, target, weight``, splitting each normalized value or id pattern's weight across its columns.

    A name that is both a commune and a district gets more weight for the column where it is more frequent.
    """
    stack_args = ", ".join(
        f"'{column}', {column}" for column in ("id", *VOCABULARY_COLUMNS)
    )
    counts = materialize(
        harmonize(
            unpack_documents(ensure_min_parallelism(stored, "_id"), mapping), mapping
        )
        .withColumn("id", _id_pattern("id"))
        .selectExpr(
            f"stack({len(VOCABULARY_COLUMNS) + 1}, {stack_args}) as (target, value)"
        )
        .groupBy("target", "value")
        .count()
        .filter("value != ''")
        .withColumn(
            "clue",
            when(col("target") == "id", concat(lit("#"), "value")).otherwise(
                fold("value")
            ),
        )
    )
    return (
        counts.join(
            counts.groupBy("target").agg(F.sum("count").alias("n_target")), "target"
        )
        .groupBy("clue", "target")
        .agg(expr("sum(count / n_target) as frequency"))
        .selectExpr(
            "clue",
            "target",
            "frequency / sum(frequency) over (partition by clue) as weight",
        )
    )


def _count_unmapped_values(feed: DataFrame, mapping: FieldMapping) -> DataFrame:
    """Return ``field_path, value, n`` for unmapped fields. ``value`` is null for arrays and booleans."""
    return materialize(
        with_object_paths(ensure_min_parallelism(feed, "feed_id"), "doc")
        .select(inline_outer("paths"))
        .filter(~col("field_path").isin(get_source_paths(mapping)))
        .filter("json_type not in ('null', 'object') and value is distinct from ''")
        .groupBy("field_path", "value")
        .agg(count("*").alias("n"))
    )


def suggest_field_mappings(
    feed: DataFrame,
    stored: DataFrame,
    mapping: FieldMapping = FIELD_MAPPING,
    min_score: float = 0.5,
) -> DataFrame:
    """Suggest the best-matching harmonized column (``target``) for each unmapped field in the feed.

    ``score`` is the fraction of the field's values that match that column's vocabulary, match a known id
    pattern, or parse with ``date_format``, which can be passed directly to a ``FieldCandidate``. Date parsing
    is the stricter check, so it wins ties. ``target`` is null when the score is below ``min_score``.
    """
    value_counts = _count_unmapped_values(feed, mapping)
    lookup_keys = array(fold("value"), concat(lit("#"), _id_pattern("value")))
    value_matches = (
        value_counts.select("field_path", "n", explode(lookup_keys).alias("clue"))
        .join(_build_value_weights(stored, mapping), "clue")
        .selectExpr(
            "field_path",
            "target",
            "string(null) as date_format",
            "0 as preference",
            "n * weight as n_fitting",
        )
    )
    matching_formats = [
        when(
            FieldCandidate("value", fmt).read(col("value")).between(*PLAUSIBLE_YEARS),
            fmt,
        )
        for fmt in DATE_FORMS
    ]
    date_matches = (
        value_counts.select(
            "field_path",
            "n",
            posexplode(array(*matching_formats)).alias("form_no", "date_format"),
        )
        .filter("date_format is not null")
        .selectExpr(
            "field_path", "'date'", "date_format", f"{len(DATE_FORMS)} - form_no", "n"
        )
    )
    best_matches = (
        value_matches.union(date_matches)
        .groupBy("field_path", "target", "date_format", "preference")
        .agg(F.sum("n_fitting").alias("n_fitting"))
        .groupBy("field_path")
        .agg(
            F.max(struct("n_fitting", "preference", "target", "date_format")).alias(
                "best"
            )
        )
    )
    return (
        value_counts.groupBy("field_path")
        .agg(F.sum("n").alias("n_values"), count("value").alias("n_distinct"))
        .join(best_matches, "field_path", "left")
        .selectExpr("*", "coalesce(best.n_fitting / n_values, 0) as score")
        .withColumn("best", when(col("score") >= min_score, col("best")))
        .select(
            "field_path",
            "n_values",
            "n_distinct",
            "best.target",
            "best.date_format",
            "score",
        )
    )
