"""Tests that each query with a SQL equivalent returns the same rows as that SQL on sample and edge-case data."""

import pytest

from civicdesk.plans import equivalent_sql, publishing, reporting
from civicdesk.plans.catalog import all_queries
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = sorted(set(all_queries()).intersection(equivalent_sql.names()))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, data_dir, name):
    query = all_queries()[name]
    actual = query(spark, data_dir)
    expected = run_sql(data_dir, name)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected, ordered=query.__module__ == reporting.__name__)


def test_raw_zone_contains_all_harmonized_documents(spark, data_dir):
    raw_df = publishing.ingest_raw_zone(spark, data_dir)
    expected = run_sql(data_dir, "harmonized_documents").drop_columns("_id")
    assert_same_rows(raw_df.select(*expected.column_names), expected)
    (constants,) = (
        raw_df.select("latitude", "longitude", "source_donnees", "date_ingestion")
        .distinct()
        .collect()
    )
    assert constants[:3] == (None, None, "mongodb") and constants.date_ingestion


def test_request_table_conforms_to_declared_schema(spark, data_dir):
    requests_df = publishing.conform_cleaned_table(spark, data_dir)
    assert_same_rows(
        requests_df.drop("created_at"), run_sql(data_dir, "declared_requests")
    )
    assert dict(requests_df.dtypes)["latitude"] == "decimal(10,7)"
    assert requests_df.select("created_at").distinct().count() == 1


def test_summary_table_conforms_to_declared_schema(spark, data_dir):
    summary_df = publishing.conform_summary_tables(spark, data_dir)
    assert_same_rows(
        summary_df.drop("date_calcul"), run_sql(data_dir, "declared_location_summary")
    )
    assert [
        dtype for _, dtype in summary_df.dtypes
    ] == "int string string int int int decimal(5,2) timestamp".split()
    assert summary_df.select("date_calcul").distinct().count() == 1
