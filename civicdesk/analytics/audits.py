"""Data quality audits for incoming documents and their harmonized output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_sort,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    json_object_keys,
    lit,
    map_keys,
    transform,
    when,
)

from civicdesk.functions.dates import utc_month
from civicdesk.functions.json_fields import (
    needs_fallback_parser,
    parse_object,
    unescape,
)
from civicdesk.functions.json_text import split_object
from civicdesk.operators.harmonize import (
    FIELD_MAPPING,
    FieldMapping,
    candidate_values,
    extract_paths,
    resolve_field,
    get_source_paths,
)
from civicdesk.operators.json_shapes import with_object_paths
from civicdesk.operators.skew import evaluate_once, ensure_min_parallelism
from civicdesk.sources.scratch import materialize


def describe_schema(stored: DataFrame) -> DataFrame:
    """Return the document count and share for each field path and JSON type in a collection.

    Scans all documents, so even a path that occurs once is found. ``is_mixed`` flags paths with
    more than one non-null type, which would cause problems for a typed reader.
    """
    # Append a null element so that the null-path group gives the total document count.
    path_types = "array_append(array_distinct(arrays_zip(paths.field_path, paths.json_type)), null)"
    counts = materialize(
        with_object_paths(ensure_min_parallelism(stored, "_id"), "doc")
        .selectExpr(f"explode({path_types}) as found")
        .groupBy("found.field_path", "found.json_type")
        .agg(count("*").alias("n_docs"))
    )
    total_docs = counts.filter("field_path is null").select("n_docs").scalar()
    n_types = count_if(col("json_type") != "null").over(
        Window.partitionBy("field_path")
    )
    paths = counts.filter("field_path is not null")
    return paths.withColumns(
        {"share": col("n_docs") / total_docs, "is_mixed": n_types > 1}
    )


def document_shape_drift(
    feed: DataFrame, mapping: FieldMapping = FIELD_MAPPING
) -> DataFrame:
    """Report monthly schema drift: each top-level key set's share, whether it is new, and its unmapped keys."""
    mapped_members = sorted(
        {path.partition(".")[0] for path in get_source_paths(mapping)}
    )
    text = col("doc")
    fallback_names = transform(
        map_keys(split_object(when(needs_fallback_parser(text), text))["members"]),
        unescape,
    )
    member_names = coalesce(
        when(parse_object(text, {}).isNotNull(), json_object_keys(text)), fallback_names
    )
    sorted_names = array_sort(array_distinct("names"))
    shapes = materialize(
        ensure_min_parallelism(feed, "feed_id")
        .select(
            utc_month("sent_at").alias("month_start"),
            evaluate_once(member_names).alias("names"),
        )
        .filter("names is not null")
        .groupBy("month_start", "names")
        .count()
        .groupBy("month_start", array_join(sorted_names, ",").alias("shape"))
        .agg(
            F.sum("count").alias("n_docs"),
            F.min(
                array_join(array_except(sorted_names, lit(mapped_members)), ",")
            ).alias("unread_members"),
        )
    )
    monthly_totals = shapes.groupBy("month_start").agg(F.sum("n_docs").alias("n_month"))
    return shapes.join(monthly_totals, "month_start").selectExpr(
        "month_start",
        "shape",
        "n_docs",
        "n_docs / n_month as share",
        "month_start = min(month_start) over (partition by shape) as is_new",
        "unread_members",
    )


def field_provenance(
    documents: DataFrame, mapping: FieldMapping = FIELD_MAPPING
) -> DataFrame:
    """Count the documents in which each source field is present, usable, chosen and overruled.

    A field is overruled when a higher-priority field with a different value is chosen. Dates are
    compared by day. Runs in a single pass without shuffling the documents.
    """
    fields = extract_paths(documents, get_source_paths(mapping))
    columns, rows = [], []
    for target, candidates in mapping.items():
        higher_priority = ["string(null)"]
        for candidate, value in zip(
            candidates, candidate_values(documents, candidates), strict=True
        ):
            sent_col = f"sent_{len(rows)}"
            usable_col = f"usable_{len(rows)}"
            chosen_expr = f"coalesce({', '.join(higher_priority)})"
            comparison_value = (
                value.substr(1, len("yyyy-MM-dd")) if target == "date" else value
            )
            columns += [
                fields[candidate.path].alias(sent_col),
                comparison_value.alias(usable_col),
            ]
            rows.append(
                f"'{target}', '{candidate.path}', count({sent_col}), count({usable_col}), "
                f"count_if({usable_col} is not null and {chosen_expr} is null), count_if({usable_col} != {chosen_expr})"
            )
            higher_priority.append(usable_col)
    output_columns = "target, field_path, n_present, n_usable, n_chosen, n_overruled"
    return documents.select(*columns).selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) as ({output_columns})"
    )


def id_collisions(documents: DataFrame) -> DataFrame:
    """Find harmonized ids shared by multiple stored documents, which would violate the request table's primary key."""
    return (
        documents.select(
            "_id",
            resolve_field(documents, "id").alias("id"),
            resolve_field(documents, "statut").alias("statut"),
        )
        .groupBy("id")
        .agg(
            count("*").alias("n_docs"),
            F.min("_id").alias("first_key"),
            F.max("_id").alias("last_key"),
            count_distinct("statut").alias("n_statuses"),
        )
        .filter("n_docs > 1")
    )
