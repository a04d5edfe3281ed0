"""Upserts shuffle whole documents for non-hot keys and individual fields for hot keys, with identical results."""

import json
import re

import pytest

from civicdesk.jobs.load import Load, load_documents
from civicdesk.operators import skew, upsert
from civicdesk.plans import loading
from civicdesk.schemas import COLLECTION, TRACKED_COLLECTION, UPLOAD_FILES
from civicdesk.session import create_literal_df
from civicdesk.sources.datasets import dataset_path
from civicdesk.sources.documents import import_collection
from civicdesk.sources.scratch import materialize
from civicdesk.sources.tables import Table
from tests.support import assert_same_rows, get_physical_plan, collect_tuples, utc

# All test data is synthetic, including the malformed JSON.
STORED_ROWS = [
    ("A", '{"n":0,"m":0}'),
    ("B", None),
    ("twice", '{"n":1}'),
    ("twice", '{"n":1}'),
    ("hot", "{"),
    (None, "{}"),
]
PATCHES = [
    {"_id": "A", "n": 1},
    {"_id": "A", "m": None},
    {"_id": "B"},
    {"_id": "twice", "n": 1},
]
KEYLESS_DOCUMENTS = [{}, {}, {"request_id": None}]
HOT = [{"_id": "hot", "n": n // 2} for n in range(80)]
UPLOAD_ROWS = [
    (1, "a.json", utc(2025, 1, 1), json.dumps(PATCHES + KEYLESS_DOCUMENTS + HOT)),
    *[
        (
            2,
            "repeated.json",
            utc(2025, 1, 2),
            '[{"_id": "A", "n": 2}, {"_id": "hot", "m": 1}]',
        )
    ]
    * 2,
    (3, "undated.json", None, '[{"_id": "A", "x": 1}, {"_id": "hot", "x": 1}]'),
    (4, "missing.json", utc(2025, 1, 3), None),
]


def _count_shuffles(df):
    return get_physical_plan(df).count("Exchange hashpartitioning")


@pytest.fixture
def uploads(spark):
    return create_literal_df(spark, UPLOAD_ROWS, UPLOAD_FILES)


@pytest.fixture
def collection(spark, tmp_path):
    return import_collection(
        create_literal_df(spark, STORED_ROWS, COLLECTION), f"{tmp_path}/collection"
    )


@pytest.fixture(params=[skew.MAX_BROADCAST_BYTES, 0], ids=["few keys", "many keys"])
def any_batch_size(request, monkeypatch):
    for module in (skew, upsert):
        monkeypatch.setattr(module, "MAX_BROADCAST_BYTES", request.param)


@pytest.mark.parametrize(("max_keys", "hot_keys"), [(10, {None, "a"}), (1, {None})])
def test_split_hot_keys_selects_most_frequent_keys_and_preserves_all_rows(
    spark, monkeypatch, max_keys, hot_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_keys)
    rows = [(None,)] * 4 + [("a",)] * 3 + [("",)] * 2 + [("b",)]
    non_hot_df, hot_df = skew.split_hot_keys(
        create_literal_df(spark, rows, "key string"), "key", max_rows=2
    )
    assert_same_rows(hot_df, [row for row in rows if row[0] in hot_keys])
    assert_same_rows(non_hot_df, [row for row in rows if row[0] not in hot_keys])


def test_non_hot_documents_shuffle_once_and_partition_count_scales_with_size(
    spark, monkeypatch
):
    monkeypatch.setattr(upsert, "_TEXT_BYTES_PER_TASK", 1000)
    n_keys = spark.sparkContext.defaultParallelism + 5
    documents_df = spark.range(n_keys).selectExpr(
        "string(id) as _id", "map('n', repeat('1', 1000)) as members", "id"
    )
    non_hot_df, hot_df = upsert.partition_by_key(materialize(documents_df))
    assert _count_shuffles(upsert.collapse_batch(non_hot_df, ["id"])) == 1
    assert non_hot_df.rdd.getNumPartitions() >= n_keys and hot_df.isEmpty()


@pytest.mark.usefixtures("any_batch_size")
def test_load_reuses_persisted_shuffle_for_rows_and_counts_then_unpersists(
    uploads, collection
):
    load = Load(uploads, lambda keys_df: collection.lookup(keys_df, TRACKED_COLLECTION))
    with load.shuffled_once():
        for df in (load.changed_rows(), load.file_counts()):
            assert "StorageLevel(disk, 1 replicas)" in get_physical_plan(df)
    assert "InMemoryRelation" not in get_physical_plan(load.changed_rows())


@pytest.mark.usefixtures("any_batch_size")
@pytest.mark.parametrize("max_gathered", [0, upsert.MAX_GATHERED])
def test_edge_case_rows_load_identically_for_any_hot_key_threshold(
    spark, uploads, collection, tmp_path, monkeypatch, max_gathered
):
    monkeypatch.setattr(upsert, "MAX_GATHERED", max_gathered)
    change_log = Table(spark, f"{tmp_path}/log")
    assert load_documents(
        uploads, collection.location, change_log=change_log.location
    ) == (4, 1, 93, 2, 91, 46, 8)
    assert_same_rows(
        collection.read().select("_id", "doc"),
        [
            ("A", '{"m":null,"n":2,"x":1}'),
            ("B", "{}"),
            ("twice", '{"n":1}'),
            ("hot", '{"m":1,"n":39,"x":1}'),
            ("None", '{"request_id":null}'),
            ("99914b932bd37a50b983c5e7c90ae93b", "{}"),
            (None, "{}"),
        ],
    )
    assert dict(collect_tuples(change_log.read().groupBy("_id").count())) == {
        "A": 4,
        "hot": 42,
    }


def test_replay_compares_documents_only_when_load_rewrites_files(
    spark, uploads, tmp_path, monkeypatch
):
    uploads.write.parquet(dataset_path(tmp_path, "upload_files"))
    create_literal_df(spark, STORED_ROWS, COLLECTION).write.parquet(
        dataset_path(tmp_path, "stored_docs")
    )
    original_count, plans = type(uploads).count, []

    def count_spy(df):
        plans.append(get_physical_plan(df))
        return original_count(df)

    monkeypatch.setattr(type(uploads), "count", count_spy)
    runs_df = loading.load_documents_replay(spark, str(tmp_path))
    # The stored null key never matches in the join, so both runs count it as changed.
    assert collect_tuples(runs_df.select("run_no", "n_inserted", "n_changed")) == [
        (1, 2, 5),
        (2, 0, 1),
    ]
    assert len(re.findall(r"Join \[_id#\d+, doc#\d+]", "".join(plans))) == 1
