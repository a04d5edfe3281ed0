"""Read and write the raw zone, a plain Parquet directory of all documents, uncleaned, in one ten-column schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicdesk import schemas
from civicdesk.sources.tables import Table


def read_raw(spark: SparkSession, *locations: str) -> DataFrame:
    """Read a raw zone, or a subset of its files, regardless of which Parquet writer produced them."""
    return spark.read.schema(schemas.RAW_REQUESTS).parquet(*locations)


def write_raw(raw_df: DataFrame, location: str) -> DataFrame:
    """Overwrite the raw zone with unpartitioned data files in ``location`` and return the written rows."""
    return Table(raw_df.sparkSession, location).replace(raw_df).read()
