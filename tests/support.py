"""Test helpers for reading results and inputs as plain Python values and comparing them."""

import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from civicdesk import schemas
from civicdesk.operators.clean import clean_requests
from civicdesk.plans import equivalent_sql
from civicdesk.sources.datasets import SCHEMAS, dataset_path


def utc(*fields):
    return datetime(*fields, tzinfo=UTC)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def collect_records(result):
    """Return the rows of a DataFrame or Arrow table as dictionaries, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_tuples(result):
    return (
        result
        if isinstance(result, list)
        else [tuple(row.values()) for row in collect_records(result)]
    )


def read_input_rows(data_dir, dataset_name):
    return collect_records(pq.read_table(dataset_path(data_dir, dataset_name)))


def run_sql(data_dir, query_name):
    """Run the named query's equivalent SQL in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(dataset_path(data_dir, table)).create_view(table)
        return pa.table(connection.sql(equivalent_sql.statement(query_name)))


def _sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_reprs,
        [value for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, ordered=False):
    """Assert that rows are equal as multisets, or as lists if ``ordered``. Floats are compared with a tolerance."""
    actual = collect_tuples(actual)
    expected = collect_tuples(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def make_raw_df(spark, rows):
    """Build a raw requests DataFrame from dictionaries that override the default column values."""
    defaults = {
        "type": "eau",
        "commune": "Aval",
        "quartier": "Centre",
        "date": "2025-03-01 00:00:00",
        "statut": "open",
        "source_donnees": "mobile",
        "date_ingestion": utc(2025, 3, 2),
    }
    return spark.createDataFrame(
        [{"id": f"R-{n:05}", **defaults, **row} for n, row in enumerate(rows)],
        schemas.RAW_REQUESTS,
    )


def make_clean_df(spark, rows):
    return clean_requests(make_raw_df(spark, rows))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
