"""Test exact deduplication against a plain Python reference that groups by normalized text."""

import hashlib
import re
from collections import defaultdict

import pytest

from civicdesk.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_input_columns,
    prose,
)
from tests.support import assert_same_rows, get_physical_plan, collect_tuples

TEXTS = [
    *EDGE_CASE_TEXTS,
    LONG_TEXT + ".",
    "a b",
    "a \t\n b",
    " a b",
    "A b",
    *(prose(n % 150, 5) for n in range(200)),
]
ROWS = [
    *enumerate(TEXTS),
    *((900 - n, "hot  text") for n in range(100)),
    (801, "hot text"),
    (3, "one"),
]
ROWS += [(None, "hot text"), (None, "only without an id")]


def compute_expected_dedup_rows(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (
                doc_id,
                keep_id,
                len(ids),
                doc_id == keep_id,
                hashlib.sha256(text.encode()).hexdigest(),
            )
            for doc_id in ids
        )


@pytest.mark.parametrize("support", [0.001, 0.1, 0.9])
def test_duplicate_flags_are_independent_of_heavy_hitter_threshold(spark, support):
    assert_same_rows(
        mark_exact_duplicates(make_documents_df(spark, ROWS), support=support),
        list(compute_expected_dedup_rows(ROWS)),
    )


def test_keeps_one_row_per_normalized_text(spark):
    docs = make_documents_df(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs, support=0.1)
    assert_same_rows(
        deduplicated.select("doc_id"),
        [
            (keep_id,)
            for keep_id, _ in {
                (row[1], row[4]) for row in compute_expected_dedup_rows(ROWS)
            }
        ],
    )
    assert preserves_input_columns(docs, deduplicated)


def test_finds_all_heavy_hitters_without_false_positives(spark):
    digest_expr = "case when id % 3 = 0 then 'third' when id % 10 = 1 then 'fifteenth' else string(id) end as digest"
    heavy_hitters = find_heavy_hitters(
        spark.range(0, 9000, 1, 30).selectExpr("id", digest_expr), support=0.05
    )
    assert sorted(collect_tuples(heavy_hitters)) == [
        ("fifteenth", 1, 600),
        ("third", 0, 3000),
    ]


def test_handles_empty_table_and_uses_no_python_udfs(spark):
    docs = make_documents_df(spark, [])
    for result in (mark_exact_duplicates(docs), drop_exact_duplicates(docs)):
        assert (
            not re.search("Python|Arrow|Pandas", get_physical_plan(result))
            and result.isEmpty()
        )
