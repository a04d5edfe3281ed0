"""Summary tables of request volumes and resolution rates by service, location and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, grouping

from civicdesk.functions.rates import percentage
from civicdesk.functions.status import SUMMARY_STATUSES, Vocabulary, is_closed, is_open
from civicdesk.operators.clean import require_fields
from civicdesk.operators.harmonize import harmonize, unpack_documents

LOCATION_KEY = ("type_service", "commune")
MONTH_KEY = ("annee", "mois", "type_service")
STATUS_COUNTS = ("nombre_demandes", "demandes_ouvertes", "demandes_fermees")


def status_counts(
    clean_df: DataFrame,
    keys: Sequence[Column | str],
    vocabulary: Vocabulary = SUMMARY_STATUSES,
) -> DataFrame:
    """Count total, open and closed requests per group. Statuses outside the vocabulary count only in the total."""
    counts = (
        F.count("*"),
        count_if(is_open(vocabulary=vocabulary)),
        count_if(is_closed(vocabulary=vocabulary)),
    )
    return clean_df.groupBy(*keys).agg(
        *(count.alias(name) for count, name in zip(counts, STATUS_COUNTS, strict=True))
    )


def sum_status_counts() -> list[Column]:
    """Return aggregate expressions that roll up ``status_counts`` rows into coarser groups."""
    return [F.sum(name).alias(name) for name in STATUS_COUNTS]


def add_resolution_rate(counts: DataFrame) -> DataFrame:
    """Add ``taux_resolution``, the unrounded percentage of closed requests."""
    return counts.withColumn(
        "taux_resolution", percentage("demandes_fermees", "nombre_demandes")
    )


def stats_by_type_location(clean_df: DataFrame) -> DataFrame:
    """Compute counts and resolution rate per service type and commune, excluding requests with no commune."""
    return add_resolution_rate(
        status_counts(require_fields(clean_df, ["commune"]), LOCATION_KEY)
    )


def compute_summary_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compute count deltas per service and commune when the documents in ``after_df`` replace ``before_df``.

    Only the changed documents are read, regardless of the collection's size.
    """
    signed_df = after_df.selectExpr("_id", "doc", "1 as sign").union(
        before_df.selectExpr("_id", "doc", "-1 as sign")
    )
    requests_df = require_fields(
        harmonize(unpack_documents(signed_df), keep=["sign"]),
        ["type", "commune", "date"],
    )
    return (
        status_counts(
            requests_df.withColumnRenamed("type", "type_service"),
            [*LOCATION_KEY, "sign"],
        )
        .groupBy(*LOCATION_KEY)
        .agg(*(expr(f"sum(sign * {name}) as {name}") for name in STATUS_COUNTS))
        .filter(" or ".join(f"{name} != 0" for name in STATUS_COUNTS))
    )


def stats_by_month(clean_df: DataFrame) -> DataFrame:
    """Count requests per year, month and service type, including those with no commune."""
    return clean_df.groupBy(*MONTH_KEY).agg(F.count("*").alias("nombre_demandes"))


def dashboard_cube(clean_df: DataFrame) -> DataFrame:
    """Build a cube of counts and rates over year, service and commune; ``all_*`` flags mark subtotals.

    Requests are pre-aggregated at the finest grain, so the eightfold expansion applies only to those groups.
    """
    subtotal_flags = {
        "annee": "all_years",
        "type_service": "all_types",
        "commune": "all_communes",
    }
    flag_columns = [
        (grouping(column) == 1).alias(flag) for column, flag in subtotal_flags.items()
    ]
    cube_df = (
        status_counts(clean_df, list(subtotal_flags))
        .cube(*subtotal_flags)
        .agg(*flag_columns, *sum_status_counts())
    )
    return add_resolution_rate(
        cube_df.select(*subtotal_flags.values(), *subtotal_flags, *STATUS_COUNTS)
    )
