"""Clean raw requests: keep rows with a service type and a valid date, and add calendar columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, month, struct, when

from civicdesk.functions.dates import (
    parse_utc_timestamp,
    is_valid_timestamp,
    utc_date,
    weekday_name,
)
from civicdesk.schemas import CLEANED_COLUMNS

# The latest version of a request is the maximum by these columns. The trailing columns are only
# tie-breakers that make the result deterministic.
VERSION_ORDER = (
    "date_ingestion",
    "date_demande",
    "statut",
    "type_service",
    "commune",
    "quartier",
    "source_donnees",
    "latitude",
    "longitude",
)


def has_valid_date() -> Column:
    """Check that the raw ``date`` is a valid UTC timestamp in the exact format yyyy-MM-dd HH:mm:ss."""
    return is_valid_timestamp(col("date"))


def require_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using filters that support predicate pushdown."""
    return df.filter(" and ".join(f"`{column}` is not null" for column in columns))


def filter_by_year(raw_df: DataFrame, year: int) -> DataFrame:
    """Filter raw rows to ``year``, using a string range so Parquet statistics can skip row groups."""
    return raw_df.filter((col("date") >= f"{year:04}-") & (col("date") < f"{year:04}."))


def cast_request_date(raw_df: DataFrame) -> DataFrame:
    """Keep raw rows with a valid date and parse it into the timestamp column ``date_demande``."""
    return (
        require_fields(raw_df, ["date"])
        .filter(has_valid_date())
        .withColumn("date_demande", parse_utc_timestamp(col("date")))
    )


def add_calendar(df: DataFrame, column: str = "date_demande") -> DataFrame:
    """Add the UTC year, month and English weekday of a timestamp."""
    day = utc_date(column)
    return df.withColumns(
        {"annee": F.year(day), "mois": month(day), "jour_semaine": weekday_name(day)}
    )


def clean_requests(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the request table, plus the ``keep`` columns. Values are copied unchanged and rows are not deduplicated."""
    dated_df = add_calendar(cast_request_date(require_fields(raw_df, ["type"])))
    return dated_df.withColumnRenamed("type", "type_service").selectExpr(
        *CLEANED_COLUMNS, *keep
    )


def rejected_requests(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean_requests`` drops, each with the first ``reason`` that applies."""
    reason = (
        when(isnull("date"), "missing_date")
        .when(~has_valid_date(), "invalid_date")
        .when(isnull("type"), "missing_type")
    )
    return require_fields(raw_df.withColumn("reason", reason), ["reason"])


def get_latest_requests(clean_df: DataFrame) -> DataFrame:
    """Return the latest version of each id. Unlike a window, an aggregate reduces hot keys before the shuffle."""
    latest_df = clean_df.groupBy("id").agg(
        F.max(struct(*VERSION_ORDER)).alias("version")
    )
    return add_calendar(latest_df.select("id", "version.*")).selectExpr(
        *CLEANED_COLUMNS
    )
