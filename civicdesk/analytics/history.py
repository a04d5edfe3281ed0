"""Rebuild month-end snapshots of the service and commune summary, which the daily overwrite does not retain.

Instead of replaying every month, build a document version only for the months in which it was patched and count it
over its validity interval. The cost scales with the number of patches rather than months times documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    explode,
    lead,
    lit,
    max_by,
    struct,
)

from civicdesk.functions.dates import utc_month
from civicdesk.operators import intake
from civicdesk.operators.clean import require_fields
from civicdesk.operators.harmonize import harmonize, unpack_documents
from civicdesk.operators.summaries import (
    LOCATION_KEY,
    add_resolution_rate,
    status_counts,
    sum_status_counts,
)
from civicdesk.operators.upsert import assemble_doc, explode_member_writes, with_members


def _explode_valid_months(months: Column) -> Column:
    """Explode ``months`` into one row per month in ``[since, until)``. A null ``until`` is open-ended."""
    return explode(
        F.filter(
            months,
            lambda m: (m >= col("since")) & ~(m >= col("until")).eqNullSafe(True),
        )
    )


def resolution_history(uploads: DataFrame, stored: DataFrame) -> DataFrame:
    """Summarize ``stored`` plus all uploads as of the end of each UTC month in which a file was received."""
    months = lit(uploads.agg(collect_set(utc_month("received_at"))).first()[0]).cast(
        "array<date>"
    )
    uploaded_docs = intake.select_documents(intake.read_json_array(uploads)).withColumn(
        "since", utc_month("received_at")
    )
    initial_docs = with_members(stored).select(
        "_id", "members", array_min(months).alias("since")
    )
    # After this aggregation, even a hot key has only one row per member and month.
    members = (
        explode_member_writes(
            uploaded_docs.unionByName(initial_docs, allowMissingColumns=True),
            [*intake.UPLOAD_ORDER, "since"],
        )
        .groupBy("_id", "name", "since")
        .agg(max_by("value", struct(*intake.UPLOAD_ORDER)).alias("value"))
    )
    versions = (
        members.withColumn(
            "patched", collect_set("since").over(Window.partitionBy("_id"))
        )
        .withColumn(
            "until",
            lead("since").over(Window.partitionBy("_id", "name").orderBy("since")),
        )
        .select(
            "_id", "name", "value", _explode_valid_months(col("patched")).alias("since")
        )
        .groupBy("_id", "since")
        .agg(assemble_doc().alias("doc"))
        .withColumn(
            "until", lead("since").over(Window.partitionBy("_id").orderBy("since"))
        )
    )
    raw_df = harmonize(unpack_documents(versions), keep=["since", "until"])
    requests = require_fields(raw_df, ["type", "commune", "date"]).withColumnRenamed(
        "type", "type_service"
    )
    counts = status_counts(requests, [*LOCATION_KEY, "since", "until"]).withColumn(
        "month_start", _explode_valid_months(months)
    )
    return add_resolution_rate(
        counts.groupBy("month_start", *LOCATION_KEY).agg(*sum_status_counts())
    )
