"""Test spaced-seed decontamination against a brute-force comparison of all window pairs."""

import gc
import random
import weakref
from itertools import product

import pytest

from civicdesk.llm import decontamination
from civicdesk.llm.decontamination import (
    DEFAULT_RULE,
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    mark_contaminated,
)
from civicdesk.operators import skew
from civicdesk.session import create_literal_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_input_columns,
    prose,
)
from tests.support import assert_same_rows, collect_tuples

BENCHMARK_TEXT = prose("item", 30)


def make_benchmark_df(spark, rows):
    return create_literal_df(spark, rows, "item_id long, text string")


def compute_expected_spans(doc_words, item_words):
    window_size = min(len(item_words), 13)
    windows = []
    max_mismatches = DEFAULT_RULE.tolerance(window_size)
    for start in range(len(doc_words) - window_size + 1):
        for item_start in range(len(item_words) - window_size + 1):
            matched_positions = [
                start + i
                for i in range(window_size)
                if doc_words[start + i] == item_words[item_start + i]
            ]
            if window_size - len(matched_positions) <= max_mismatches:
                windows.append([matched_positions[0], matched_positions[-1] + 1])
    merged = []
    for start, end in sorted(windows):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return merged


@pytest.mark.parametrize("max_block_bytes", [1 << 20, 300])
def test_overlaps_match_brute_force(spark, max_block_bytes):
    rng = random.Random(3)
    items = [
        prose(f"item {n}", length).split()
        for n, length in enumerate((5, 8, 10, 12, 13, 20, 40))
    ]
    items += [["la"] * 15, items[-1][:20] + ["other"] * 3]
    texts = []
    for seed in range(70):
        passage = [
            word if rng.random() < 0.88 else "changed"
            for word in rng.choice(items)[rng.choice([0, 0, 3]) :]
        ]
        texts.append(
            prose(seed, rng.choice([0, 6])).split() + passage * rng.randint(1, 2)
        )
    pairs = product(enumerate(texts), enumerate(items))
    expected = [
        (doc_id, item_id, *span)
        for (doc_id, text), (item_id, item) in pairs
        for span in compute_expected_spans(text, item)
    ]
    docs = make_documents_df(spark, map(" ".join, texts))
    benchmark = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    assert len(expected) > 40
    assert_same_rows(
        find_overlaps(docs, benchmark, max_block_bytes=max_block_bytes), expected
    )
    clean_docs = drop_contaminated(docs, benchmark, max_block_bytes=max_block_bytes)
    assert_same_rows(
        clean_docs.select("doc_id"),
        list(zip(set(range(70)) - {row[0] for row in expected})),
    )
    assert preserves_input_columns(docs, clean_docs)


def test_short_items_match_exactly_and_allow_one_substitution_from_seven_words(spark):
    # The items and their corrupted copies are synthetic.
    items = {
        length: [f"i{length}w{n}" for n in range(length)] for length in range(1, 13)
    }
    texts, expected = [], []
    for length, item in items.items():
        for replaced_pos in [None, *range(length)]:
            if replaced_pos is None or length >= 7:
                expected.append(
                    (
                        len(texts),
                        length,
                        1 + (replaced_pos == 0),
                        1 + length - (replaced_pos == length - 1),
                    )
                )
            texts.append(
                " ".join(
                    [
                        "before",
                        *("x" if n == replaced_pos else w for n, w in enumerate(item)),
                        "after",
                    ]
                )
            )
    texts += [
        " ".join([*items[8][:6], "x", "x"]),
        " ".join(items[4][:2]),
        " ".join(items[4][2:]),
    ]
    docs = make_documents_df(spark, texts)
    benchmark = make_benchmark_df(
        spark, [(n, " ".join(item)) for n, item in items.items()]
    )
    assert_same_rows(find_overlaps(docs, benchmark), expected)
    clean_ids = set(range(len(texts))) - {row[0] for row in expected}
    assert_same_rows(
        drop_contaminated(docs, benchmark).select("doc_id"), list(zip(clean_ids))
    )


def test_edge_case_rows(spark):
    words = BENCHMARK_TEXT.split()
    chinese_text = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    contaminated_rows = [
        (20, f"{LONG_TEXT} {BENCHMARK_TEXT}"),
        (21, "“" + "—".join(words).replace("a", "A").replace("é", "É")),
        (22, BENCHMARK_TEXT),
    ]
    contaminated_rows += [
        (22, BENCHMARK_TEXT),
        (None, BENCHMARK_TEXT),
        (23, f"前言。{chinese_text}"),
    ]
    other_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, " ".join(words[:9])),
        (11, " ".join(words[9:18])),
    ]
    docs = (
        make_documents_df(spark, other_rows + contaminated_rows)
        .orderBy("doc_id")
        .coalesce(1)
    )
    benchmark = make_benchmark_df(
        spark,
        [
            (1, BENCHMARK_TEXT),
            (1, BENCHMARK_TEXT),
            (2, None),
            (3, ""),
            (4, "one"),
            (None, chinese_text),
        ],
    )
    expected = [
        (doc_id, True, 1, 16 if doc_id == 23 else 30) for doc_id, _ in contaminated_rows
    ]
    marked = mark_contaminated(docs, find_overlaps(docs, benchmark))
    expected += [
        (doc_id, True, 1, 1) if text == "one" else (doc_id, False, 0, 0)
        for doc_id, text in other_rows
    ]
    assert_same_rows(marked, expected)


@pytest.mark.parametrize(
    ("max_block_bytes", "max_broadcast_bytes"),
    [(1 << 20, 1 << 20), (100, 1 << 20), (100, 0)],
)
def test_keeps_clean_row_sharing_id_with_contaminated_row(
    spark, monkeypatch, max_block_bytes, max_broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    other_item = prose("other item", 30)
    clean_rows = [
        (1, prose(1)),
        (1, prose(1)),
        (1, None),
        (None, prose(2)),
        (None, None),
    ]
    docs = make_documents_df(
        spark,
        [*clean_rows, (1, BENCHMARK_TEXT), (None, other_item), (None, other_item)],
    )
    clean_docs = drop_contaminated(
        docs,
        make_benchmark_df(spark, [(1, BENCHMARK_TEXT), (2, other_item)]),
        max_block_bytes=max_block_bytes,
    )
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs.select("doc_id", "text"), clean_rows)


def test_large_benchmark_keeps_one_block_in_memory_at_a_time(spark, monkeypatch):
    build_index = decontamination._index
    seed_refs = []
    live_index_counts = []

    def build_index_spy(items, rule):
        gc.collect()
        live_index_counts.append(sum(ref() is not None for ref in seed_refs))
        index = build_index(items, rule)
        seed_refs.append(weakref.ref(index.seeds))
        return index

    monkeypatch.setattr(decontamination, "_index", build_index_spy)
    items = [prose(f"item {n}", 30) for n in range(4)]
    overlaps = find_overlaps(
        make_documents_df(spark, items),
        make_benchmark_df(spark, enumerate(items)),
        max_block_bytes=250,
    )
    assert_same_rows(overlaps, [(n, n, 0, 30) for n in range(4)])
    assert len(seed_refs) > 1 and not any(live_index_counts)


def test_empty_tables(spark):
    assert collect_tuples(
        drop_contaminated(
            make_documents_df(spark, [BENCHMARK_TEXT]), make_benchmark_df(spark, [])
        ).select("doc_id")
    ) == [(0,)]
    assert find_overlaps(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, BENCHMARK_TEXT)])
    ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="can miss"):
        OverlapRule(masks=("111111",))
