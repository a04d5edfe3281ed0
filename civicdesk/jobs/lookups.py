"""Store the request table for fast lookups by date, service, status and commune."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from civicdesk.sources.warehouse import write_clustered

PARTITION_BY = ("annee", "mois")

# Lowest cardinality first, so that later columns still form long sorted runs.
SORT_BY = ("type_service", "statut", "commune", "date_demande")


def store_for_lookups(requests: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location`` with the requests, partitioned by month, and return the stored table."""
    return write_clustered(requests, location, PARTITION_BY, SORT_BY).read()


def find_requests(requests: DataFrame, **filters: object) -> DataFrame:
    """Filter requests by column equality, e.g. ``annee=2025, mois=3, statut="pending"``."""
    for column, value in filters.items():
        requests = requests.filter(col(column) == value)
    return requests
