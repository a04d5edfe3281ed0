"""Tests for publishing: field mappings, partition pruning, incremental merges and full Parquet exports."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, timestamp_micros

from civicdesk.jobs import incremental, lookups
from civicdesk.operators.harmonize import FIELD_MAPPING, FieldCandidate, harmonize
from civicdesk.plans import publishing
from civicdesk.plans.inputs import read_clean
from civicdesk.schemas import (
    CLEANED_TABLE,
    LOCATION_SUMMARY_TABLE,
    MONTHLY_SUMMARY_TABLE,
)
from civicdesk.sources.datasets import dataset_path
from civicdesk.sources.raw_zone import read_raw
from civicdesk.sources.tables import Table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    make_raw_df,
    collect_records,
    run_sql,
    collect_tuples,
    utc,
)


def test_field_mapping_is_extensible_and_missing_fields_are_null(spark):
    documents_df = spark.createDataFrame(
        [(7, "01.03.2025", ["eau"], "x")],
        "id int, jour string, type array<string>, event string",
    )
    mapping = {
        **FIELD_MAPPING,
        "date": (*FIELD_MAPPING["date"], FieldCandidate("jour", "dd.MM.yyyy")),
    }
    assert harmonize(documents_df, mapping).first()[:5] == (
        "7",
        '["eau"]',
        None,
        None,
        "2025-03-01 00:00:00",
    )
    with pytest.raises(ValueError, match="date format"):
        harmonize(
            documents_df, {**FIELD_MAPPING, "date": [FieldCandidate("jour", "MM.yyyy")]}
        )


def test_single_month_lookup_prunes_other_partitions(spark, awkward_dir, tmp_path):
    clean_df = read_clean(spark, awkward_dir)
    stored_df = lookups.store_for_lookups(clean_df, str(tmp_path))
    assert_same_rows(stored_df, clean_df)
    # Corrupt the files in all other partitions so that the lookup fails if it reads them.
    for file in tmp_path.rglob("*.parquet"):
        if file.parent.parts[-2:] != ("annee=2025", "mois=3"):
            file.write_bytes(bytes(file.stat().st_size))
    assert_same_rows(
        lookups.find_requests(stored_df, annee=2025, mois=3),
        clean_df.filter("annee = 2025 and mois = 3"),
    )


def test_yearly_batches_push_down_ingestion_time_range(
    spark, tmp_path, settings, monkeypatch
):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.datetime.java8API.enabled": "true",
        }
    )
    timestamps = [utc(2024, 12, 31, 23, 59, 59, 999_999), utc(2025, 1, 1)]
    make_raw_df(spark, [{"date_ingestion": ts} for ts in timestamps]).write.parquet(
        dataset_path(tmp_path, "raw_requests")
    )
    batches = []
    monkeypatch.setattr(
        incremental, "merge_requests", lambda batch, location: batches.append(batch)
    )
    publishing.merge_latest_requests(spark, str(tmp_path))
    for ts, batch in zip(timestamps, batches, strict=True):
        assert collect_tuples(batch.select("date_ingestion")) == [(ts,)]
        assert (
            f"GreaterThanOrEqual(date_ingestion,{ts.year}-01-01T00:00:00Z)"
            in get_physical_plan(batch)
        )
        assert (
            f"LessThanOrEqual(date_ingestion,{ts.year + 1}-01-01T00:00:00Z)"
            in get_physical_plan(batch)
        )


def test_yearly_batches_handle_null_ids_duplicates_and_extreme_timestamps(
    spark, tmp_path
):
    # Synthetic rows. The last two timestamps are sentinel values for "infinity" in some database exports.
    rows = [
        {"id": None},
        {"id": None},
        {"id": "twice"},
        {"id": "twice"},
        {"id": "never", "date_ingestion": None},
    ]
    rows += [
        {"id": str(year), "date_ingestion": utc(year, 12, 30)}
        for year in (1, 1969, 9999)
    ]
    max_timestamp_df = make_raw_df(spark, [{"id": "endless"}]).withColumn(
        "date_ingestion", timestamp_micros(lit(2**63 - 1))
    )
    make_raw_df(spark, rows).union(max_timestamp_df).write.parquet(
        dataset_path(tmp_path, "raw_requests")
    )
    merged_df = publishing.merge_latest_requests(spark, str(tmp_path))
    assert_same_rows(
        merged_df.select("id"),
        [(key,) for key in (None, "twice", "1", "1969", "9999", "endless")],
    )


def test_plain_parquet_export_contains_only_latest_run(spark, awkward_dir):
    raw_rows = collect_records(run_sql(awkward_dir, "harmonized_documents"))
    clean_rows = [row for row in raw_rows if row["type"] is not None and row["date"]]
    rows_with_commune = [row for row in clean_rows if row["commune"] is not None]
    datasets = {
        "raw": raw_rows,
        CLEANED_TABLE: clean_rows,
        MONTHLY_SUMMARY_TABLE: clean_rows,
        LOCATION_SUMMARY_TABLE: rows_with_commune,
    }
    expected = [
        (name, *count)
        for name, rows in datasets.items()
        for count in Counter(r["type"] for r in rows).items()
    ]
    assert_same_rows(
        publishing.publish_plain_folders(spark, awkward_dir).drop("n_rows"), expected
    )
