"""Tests that compare the upsert audits with a sequential replay of each key's deliveries."""

from collections import defaultdict
from datetime import date

import pytest

from civicdesk.plans import quality
from tests import by_hand
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def requests(data_dir):
    """Return each key, its deliveries as (sent_at, document, harmonized row), and its harmonized stored document."""
    deliveries_by_key = defaultdict(list)
    for row, document in by_hand.read_deliveries(data_dir):
        key = by_hand.derive_key(document)[0]
        deliveries_by_key[key].append(
            (row["sent_at"], document, by_hand.harmonize_document(key, document))
        )
    stored_docs = by_hand.replay_feed(data_dir)
    return [
        (
            key,
            deliveries_by_key[key],
            by_hand.harmonize_document(key, stored_docs[key][0]),
        )
        for key in deliveries_by_key
    ]


def _has_required_fields(row):
    return row.type is not None and row.date is not None


def test_detects_key_collisions(spark, data_dir, requests):
    expected = []
    for key, deliveries, _ in requests:
        distinct_requests = {
            (row.type, row.commune, row.date[:10])
            for _, _, row in deliveries
            if _has_required_fields(row)
        }
        request_dates = [date.fromisoformat(day) for _, _, day in distinct_requests]
        if len(distinct_requests) > 1:
            expected.append(
                (key, len(distinct_requests), min(request_dates), max(request_dates))
            )
    assert expected
    assert_same_rows(quality.overloaded_keys(spark, data_dir), expected)


def test_detects_incomplete_requests(spark, data_dir, requests):
    expected = []
    for key, deliveries, stored_row in requests:
        cause = (
            "erased"
            if any(_has_required_fields(row) for _, _, row in deliveries)
            else "never_sent"
        )
        if not _has_required_fields(stored_row):
            expected.append(
                (
                    key,
                    stored_row.type is None,
                    stored_row.date is None,
                    cause,
                    len(deliveries),
                    deliveries[-1][0],
                )
            )
    assert {row[3] for row in expected} == {"erased", "never_sent"}
    assert_same_rows(quality.incomplete_requests(spark, data_dir), expected)


def test_detects_shadowed_statuses(spark, data_dir, requests):
    expected = []
    for key, deliveries, stored_row in requests:
        status_fields = ("status", "statut", "state")
        updates = [
            (row.statut, sent_at)
            for sent_at, doc, row in deliveries
            if any(doc.get(name) is not None for name in status_fields)
        ]
        if updates and updates[-1][0] != stored_row.statut:
            expected.append((key, stored_row.statut, *updates[-1]))
    assert expected
    assert_same_rows(quality.shadowed_statuses(spark, data_dir), expected)
