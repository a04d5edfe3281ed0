"""Group documents into cases by the identifiers they share or reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from civicdesk.operators.components import label_groups
from civicdesk.operators.harmonize import FIELD_MAPPING, candidate_values


def link_request_ids(documents: DataFrame) -> DataFrame:
    """Return each document's case id (the smallest ``_id`` in the case) and case size.

    Edges connect documents to their identifiers rather than to each other, so the edge count is
    linear, not quadratic, in the number of documents sharing an identifier.
    """
    identifiers = explode(array(*candidate_values(documents, FIELD_MAPPING["id"])))
    edges = documents.select(col("_id").alias("a"), identifiers.alias("b")).filter(
        "a != b and trim(b) != ''"
    )
    return label_groups(documents.selectExpr("_id as node"), edges).toDF(
        "_id", "case_id", "case_size"
    )
