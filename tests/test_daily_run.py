"""End-to-end tests for the daily run, from files to tables, including failures, retries and restarts."""

import json

import pytest
from civicdesk.jobs.load import load_documents
from civicdesk.jobs.withdraw import withdraw_uploads
from civicdesk.plans import publishing, steps
from civicdesk.schemas import (
    CLEANED_TABLE,
    COLLECTION,
    LOCATION_SUMMARY_TABLE,
    MONTHLY_SUMMARY_TABLE,
    UPLOAD_FILES,
)
from civicdesk.sources.raw_zone import read_raw
from tests import by_hand
from tests.support import (
    assert_same_rows,
    read_input_rows,
    collect_records,
    collect_tuples,
    utc,
)

# Synthetic data covering every date field, a partial update, a duplicate, and documents that cleaning drops.
DOCUMENTS = [
    {
        "_id": "REQ-1",
        "event_date": "2025/10/26",
        "service": "dechets",
        "location": {"commune": "Bréval"},
        "comment": None,
    },
    {
        "event": {
            "id": "EV-1",
            "timestamp": 1735689600,
            "payload": {"type": "voirie", "commune": "Aval", "quartier": "Centre"},
        }
    },
    {
        "request_id": "R-1",
        "created_at": "01/03/2025",
        "category": "voirie",
        "city": "Aval",
        "district": "Nord",
        "status": "open",
    },
    {"request_id": "R-1", "status": "closed", "district": None},
    {
        "_id": "REQ-1",
        "event_date": "2025/10/26",
        "service": "dechets",
        "location": {"commune": "Bréval"},
        "comment": None,
    },
    {
        "id": "D-1",
        "date_creation": "2025-03-15",
        "type_demande": "eau",
        "localisation": "Amont",
        "statut": "resolu",
    },
    {
        "ref": "F-1",
        "created": "2024-12-31",
        "service_type": "eau",
        "localisation": "6.13,1.22",
        "state": "rejected",
    },
    {
        "_id": "S-1",
        "date_signalement": "2025-03-02",
        "type": "eau",
        "localisation": "Côte-Nord",
        "statut": "terminé",
    },
    {"_id": "X-1", "created_at": "2025-03-01", "type": "eau", "city": "Aval"},
    {"_id": "X-2", "created": "2025-01-05", "city": "Aval"},
    {"type": "éclairage", "city": "Bréval"},
]


def _make_uploads_df(spark, documents):
    return spark.createDataFrame(
        [(1, "a.json", utc(2025, 11, 1), json.dumps(documents))], UPLOAD_FILES
    )


def _load_expected_collection(data_dir):
    return by_hand.load(data_dir, by_hand.read_stored_collection(data_dir)).collection


def test_daily_run_summary_matches_reference(spark, data_dir):
    assert_same_rows(
        publishing.daily_run(spark, data_dir),
        by_hand.compute_location_summary(_load_expected_collection(data_dir)),
    )


def test_report_reconciles_every_stage(spark, awkward_dir):
    load_result = by_hand.load(awkward_dir, by_hand.read_stored_collection(awkward_dir))
    raw_rows = [
        by_hand.harmonize_document(key, document)
        for key, document in load_result.collection.items()
    ]
    cleaned_rows = [
        (row.date[:7], row.type)
        for row in raw_rows
        if row.type is not None and row.date
    ]
    assert dict(collect_tuples(publishing.daily_run_report(spark, awkward_dir))) == {
        "files": len(load_result.files),
        "files_rejected": sum(not file[1] for file in load_result.files),
        "documents_read": sum(file[2] for file in load_result.files),
        "collection": len(raw_rows),
        "raw": len(raw_rows),
        "raw_with_type": sum(row.type is not None for row in raw_rows),
        "raw_with_commune": sum(row.commune is not None for row in raw_rows),
        CLEANED_TABLE: len(cleaned_rows),
        LOCATION_SUMMARY_TABLE: len(
            by_hand.compute_location_summary(load_result.collection)
        ),
        MONTHLY_SUMMARY_TABLE: len(set(cleaned_rows)),
    }


def test_restarted_run_matches_uninterrupted_run(spark, awkward_dir):
    rows = collect_records(publishing.daily_run_restart(spark, awkward_dir))
    published_rows = [
        (
            row["id"],
            row["type_service"],
            row["commune"],
            row["quartier"],
            str(row["date_demande"])[:19],
            row["statut"],
        )
        for row in rows
    ]
    raw_rows = [
        by_hand.harmonize_document(key, document)
        for key, document in _load_expected_collection(awkward_dir).items()
    ]
    assert_same_rows(
        published_rows, [row for row in raw_rows if row.type is not None and row.date]
    )
    assert len({row["date_ingestion"] for row in rows}) == 1


def test_load_steps_in_isolation(spark, awkward_dir):
    batch_load = by_hand.load(awkward_dir, {})
    merged_collection = _load_expected_collection(awkward_dir)
    accepted_file_ids = {
        file_id for file_id, is_accepted, *_ in batch_load.files if is_accepted
    }
    expected = [
        (file["file_id"], pos, by_hand.derive_key(document)[0], len(document))
        for file in read_input_rows(awkward_dir, "upload_files")
        if file["file_id"] in accepted_file_ids
        for pos, document in enumerate(json.loads(file["content"]))
    ]
    assert_same_rows(steps.read_json_array(spark, awkward_dir), expected)
    for step, collection in (
        (steps.collapse_batch, batch_load.collection),
        (steps.upsert_documents, merged_collection),
    ):
        assert_same_rows(
            step(spark, awkward_dir),
            [
                (key, by_hand.to_canonical_json(collection[key]))
                for key in batch_load.collection
            ],
        )


def test_ingestion_steps_in_isolation(spark, awkward_dir):
    stored_collection = by_hand.read_stored_collection(awkward_dir)
    assert collect_tuples(steps.check_not_empty(spark, awkward_dir)) == [
        (len(stored_collection),)
    ]
    assert_same_rows(
        steps.harmonize(spark, awkward_dir).select(
            "_id", "id", "type", "commune", "quartier", "date", "statut"
        ),
        [
            (key, *by_hand.harmonize_document(key, document))
            for key, document in stored_collection.items()
        ],
    )
    documents = read_input_rows(awkward_dir, "request_docs")
    assert collect_records(steps.read_documents(spark, awkward_dir)) == documents
    assert steps.check_output(spark, awkward_dir).first()[:2] == (1, len(documents))


def test_backfill_matches_month_end_snapshots(spark, data_dir):
    def get_received_month(file):
        return file["received_at"].date().replace(day=1)

    def compute_summary_as_of(month):
        load_result = by_hand.load(
            data_dir,
            by_hand.read_stored_collection(data_dir),
            lambda file: get_received_month(file) <= month,
        )
        return [
            (month, *row)
            for row in by_hand.compute_location_summary(load_result.collection)
        ]

    expected = [
        row
        for month in set(
            map(get_received_month, read_input_rows(data_dir, "upload_files"))
        )
        for row in compute_summary_as_of(month)
    ]
    assert_same_rows(publishing.backfill_resolution_history(spark, data_dir), expected)


def test_withdrawal_matches_load_without_withdrawn_files(spark, sample_dir):
    stored_collection = by_hand.read_stored_collection(sample_dir)
    before = by_hand.load(sample_dir, stored_collection).collection
    after = by_hand.load(
        sample_dir, stored_collection, lambda file: file["received_at"].month != 6
    ).collection
    june_load = by_hand.load(
        sample_dir, {}, lambda file: file["received_at"].month == 6
    )
    rows = collect_tuples(publishing.withdraw_uploads(spark, sample_dir))
    expected = [
        (
            key,
            "kept" if after[key] == doc else "reverted",
            by_hand.to_canonical_json(after[key]),
        )
        for key, doc in before.items()
        if key in after
    ]
    assert_same_rows(
        [row[:3] for row in rows],
        expected + [(key, "removed", None) for key in before.keys() - after],
    )
    assert (
        sum(row[3] for row in rows) == sum(file[2] for file in june_load.files)
        and len({row[1] for row in rows}) == 3
    )
