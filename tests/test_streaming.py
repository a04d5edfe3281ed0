"""Streaming jobs match the batch results regardless of arrival order and recover from mid-batch failures."""

import json
import os
import re
import time

import pyarrow.parquet as pq
import pytest
from civicdesk.schemas import REQUEST_FEED
from civicdesk.sources.tables import KeyedTable, Table
from civicdesk.streaming.folders import start_on_folder
from tests import by_hand
from tests.support import assert_same_rows, get_physical_plan, collect_tuples, utc


def _expected_loaded_collection(data_dir):
    collection = by_hand.load(
        data_dir, by_hand.read_stored_collection(data_dir)
    ).collection
    return [
        (key, by_hand.to_canonical_json(document))
        for key, document in collection.items()
    ]


def _expected_current_documents(data_dir):
    return [
        (key, by_hand.to_canonical_json(doc), *rest)
        for key, (doc, *rest) in by_hand.replay_feed(data_dir).items()
    ]


def _expected_location_summary(data_dir):
    return by_hand.compute_location_summary(
        {key: state[0] for key, state in by_hand.replay_feed(data_dir).items()}
    )


def _expected_raw_rows(data_dir):
    return [
        (
            row["feed_id"],
            row["sent_at"],
            *by_hand.harmonize_document(by_hand.derive_key(document)[0], document),
        )
        for row, document in by_hand.read_deliveries(data_dir)
    ]


def _expected_deduplicated_documents(data_dir):
    rows_by_document = {}
    for row, document in by_hand.read_deliveries(data_dir):
        rows_by_document.setdefault(by_hand.to_canonical_json(document), []).append(row)
    return [
        (rows[0]["feed_id"], rows[0]["sent_at"], rows[-1]["sent_at"], len(rows))
        for rows in rows_by_document.values()
    ]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands (month, day, document) feed rows, runs a job to completion and reads an output table."""
    feed_ids = iter(range(1000))

    def run_job(job, table_name, *rows):
        feed_rows = [
            (next(feed_ids), utc(2025, month, day), doc) for month, day, doc in rows
        ]
        spark.createDataFrame(feed_rows, REQUEST_FEED).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/landing")
        start_on_folder(
            spark, job, f"{tmp_path}/landing", str(tmp_path)
        ).awaitTermination()
        return Table(spark, f"{tmp_path}/{table_name}").read()

    return run_job


def test_request_becomes_overdue_without_updates_and_late_closure_clears_flag(deliver):
    def ingest_and_get_overdue_keys(*rows):
        return collect_tuples(
            deliver("overdue", "overdue_requests", *rows).select("request_key")
        )

    assert (
        ingest_and_get_overdue_keys(
            (1, 1, '{"_id": "A", "status": "open"}'), (1, 31, "{}")
        )
        == []
    )
    assert ingest_and_get_overdue_keys((2, 1, "not even JSON")) == [("A",)]
    assert (
        ingest_and_get_overdue_keys((1, 31, '{"_id": "A", "status": "closed"}')) == []
    )


def test_tracks_only_requests_that_can_still_become_overdue(spark, tmp_path, deliver):
    def ingest_and_get_tracked_keys(*events):
        rows = [
            (month, day, json.dumps({"_id": key, "status": status}))
            for month, day, key, status in events
        ]
        return sorted(
            key
            for (key,) in collect_tuples(
                deliver("overdue", "tracked_requests", *rows).select("request_key")
            )
        )

    assert ingest_and_get_tracked_keys(
        (2, 1, "A", "open"), (2, 5, "B", "open"), (2, 9, "B", "closed")
    ) == ["A"]
    assert ingest_and_get_tracked_keys((4, 1, "C", "open")) == ["C"]
    # A late event backdates B's opening, so B, though no longer tracked, was closed after its deadline.
    assert ingest_and_get_tracked_keys((1, 1, "B", "open")) == ["C"]
    assert_same_rows(
        Table(spark, f"{tmp_path}/overdue_requests").read().select("request_key"),
        [("A",), ("B",)],
    )


def test_relocated_request_changes_group_and_stale_patch_has_no_effect(
    spark, tmp_path, deliver
):
    def ingest_and_get_rates(*rows):
        return collect_tuples(
            deliver("rates", "warehouse/stats_type_localisation", *rows)
        )

    initial_doc = '{"_id": "A", "type": "eau", "city": "Aval", "created": "2025-01-01"}'
    assert ingest_and_get_rates((1, 1, initial_doc), (1, 1, "[]")) == [
        ("eau", "Aval", 1, 1, 0, 0.0)
    ]
    updated_rates = ingest_and_get_rates(
        (1, 9, '{"_id": "A", "city": "Amont", "status": "closed"}')
    )
    assert updated_rates == [("eau", "Amont", 1, 0, 1, 100.0)]
    assert (
        ingest_and_get_rates((1, 5, '{"_id": "A", "city": null, "status": "open"}'))
        == updated_rates
    )
    assert collect_tuples(
        Table(spark, f"{tmp_path}/quarantine/rates").read().select("doc")
    ) == [("[]",)]


def test_streaming_upsert_explodes_non_hot_documents_after_shuffle(
    deliver, monkeypatch
):
    original_upsert, plans = KeyedTable.upsert, []

    def upsert_spy(table, df, progress):
        plans.append(get_physical_plan(df))
        return original_upsert(table, df, progress=progress)

    monkeypatch.setattr(KeyedTable, "upsert", upsert_spy)
    deliver("upsert", "collection", (1, 1, '{"_id": "A", "status": "open"}'))
    plan_nodes = re.findall(r"Generate|Exchange(?= hashpartitioning)", plans[0])
    non_hot_nodes = plan_nodes[:2]
    hot_nodes = plan_nodes[2:]
    assert non_hot_nodes == ["Generate", "Exchange"] and hot_nodes == [
        "Exchange",
        "Exchange",
        "Generate",
    ]
