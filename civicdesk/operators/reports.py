"""Standard reports over the published tables. Ties are broken by name, so every top-k is deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from civicdesk.functions.rates import rounded_percentage
from civicdesk.functions.status import REPORT_STATUSES
from civicdesk.operators.clean import require_fields
from civicdesk.operators.summaries import LOCATION_KEY, status_counts


def _count_by(clean: DataFrame, *keys: str) -> DataFrame:
    return clean.groupBy(*keys).agg(count("*").alias("nb_demandes"))


def _count_by_descending(clean: DataFrame, key: str) -> DataFrame:
    return _count_by(clean, key).orderBy(desc("nb_demandes"), key)


def preview(rows: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by all columns, so the result is independent of file layout."""
    return rows.orderBy(*rows.columns).limit(n)


def total_requests(clean: DataFrame) -> DataFrame:
    """Count all requests."""
    return clean.agg(count("*").alias("total_demandes"))


def requests_by_type(clean: DataFrame) -> DataFrame:
    """Count requests per service type, highest count first."""
    return _count_by_descending(clean, "type_service")


def top_communes(clean: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` communes with the most requests."""
    return _count_by_descending(require_fields(clean, ["commune"]), "commune").limit(k)


def status_share(clean: DataFrame) -> DataFrame:
    """Count requests per status with their percentage of the total to two decimals, highest count first."""
    counts_df = _count_by(clean, "statut")
    share = rounded_percentage(
        col("nb_demandes"), counts_df.agg(F.sum("nb_demandes")).scalar()
    )
    return counts_df.withColumn("pourcentage", share.cast("double")).orderBy(
        desc("nb_demandes"), "statut"
    )


def open_closed_by_commune(clean: DataFrame, k: int = 10) -> DataFrame:
    """Count open and closed requests in the top ``k`` communes by volume, using the narrower ``REPORT_STATUSES``."""
    counts_df = status_counts(
        require_fields(clean, ["commune"]), ["commune"], REPORT_STATUSES
    )
    return (
        counts_df.toDF("commune", "total", "ouvertes", "fermees")
        .orderBy(desc("total"), "commune")
        .limit(k)
    )


def requests_by_year(clean: DataFrame) -> DataFrame:
    """Count requests per year, latest first."""
    return _count_by(clean, "annee").orderBy(desc("annee"))


def requests_by_month(clean: DataFrame, year: int = 2025) -> DataFrame:
    """Count requests per month of ``year``, in month order."""
    return _count_by(clean.filter(col("annee") == year), "annee", "mois").orderBy(
        "mois"
    )


def requests_by_weekday(clean: DataFrame) -> DataFrame:
    """Count requests per day of the week, highest count first."""
    return _count_by_descending(clean, "jour_semaine")


def top_type_locations(by_location: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of the service-and-commune summary by request count."""
    return by_location.orderBy(desc("nombre_demandes"), *LOCATION_KEY).limit(k)


def best_resolution(
    by_location: DataFrame, min_count: int = 10, k: int = 10
) -> DataFrame:
    """Return the top ``k`` summary rows by resolution rate, among those with more than ``min_count`` requests."""
    return (
        by_location.filter(col("nombre_demandes") > min_count)
        .select(*LOCATION_KEY, "nombre_demandes", "taux_resolution")
        .orderBy(desc("taux_resolution"), *LOCATION_KEY)
        .limit(k)
    )


def monthly_trend(by_month: DataFrame, year: int = 2025) -> DataFrame:
    """Return the monthly summary for ``year``, sorted by month and then request count, both descending."""
    return by_month.filter(col("annee") == year).orderBy(
        desc("mois"), desc("nombre_demandes"), "type_service"
    )
