"""Tests for SimHash and its index against reference fingerprints and a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from civicdesk.llm.gray_index import (
    BitPatterns,
    build_index,
    gray_rank,
    search,
    find_spanning_edges,
)
from civicdesk.llm.simhash import drop_near_duplicates, group_near_duplicates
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


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
        )
    )


def find_pairs_within_hamming_distance(codes, max_distance):
    codes = np.array(codes, np.int64).view(np.uint64)
    return np.argwhere(
        np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    ).tolist()


def find_connected_components(n_nodes, edges):
    component_ids = list(range(n_nodes))
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def generate_skewed_fingerprints(n_codes):
    """Generate random fingerprints, near-duplicate chains, and one dense cluster with about a third of the total."""
    rng = random.Random(5)
    codes = [0, 2**64 - 1, 2**63]
    while len(codes) < n_codes:
        code = rng.choice([rng.getrandbits(64), rng.choice(codes), 0x0123456789ABCDEF])
        codes.append(
            code ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return sorted({to_signed_int64(code) for code in codes})


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_index_search_matches_brute_force(distance):
    codes = generate_skewed_fingerprints(1500)
    entries = BitPatterns.of_codes(np.array(codes))
    actual_pairs = np.concatenate(
        [
            np.column_stack(pairs)
            for pairs in search(build_index(entries), entries, distance)
        ]
    )
    assert sorted(actual_pairs.tolist()) == find_pairs_within_hamming_distance(
        codes, distance
    )


def test_index_stores_each_bit_once_per_root_to_leaf_path():
    index = build_index(BitPatterns.of_codes(np.arange(64) ^ np.arange(64) >> 1))
    assert [np.bitwise_count(level.masks).max() for level in index] == [58, 2, 2, 2]


def test_gray_rank_sorts_in_gray_code_order(spark):
    codes = [row.id for row in spark.range(256).orderBy(gray_rank(col("id"))).collect()]
    assert codes == [n ^ n >> 1 for n in range(256)]


@pytest.mark.parametrize(("distance", "page_size"), [(2, 17), (3, 10_000), (0, 100)])
def test_spanning_edges_preserve_components_across_pages(
    spark, many_partitions, distance, page_size
):
    codes = generate_skewed_fingerprints(900)
    code_pairs = collect_tuples(
        find_spanning_edges(
            create_literal_df(spark, zip(codes), "code long"), distance, page_size
        )
    )
    edges = [(codes.index(a), codes.index(b)) for a, b in code_pairs]
    assert find_connected_components(len(codes), edges) == find_connected_components(
        len(codes), find_pairs_within_hamming_distance(codes, distance)
    )


def test_groups_near_duplicates_and_keeps_lowest_id(spark):
    near_duplicates = [f"{prose(n % 4, 2000)} {n}" for n in range(20)]
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT + " end",
        "ONE",
        *near_duplicates,
        *["a hot text"] * 30,
        *map(prose, range(10, 40)),
    ]
    codes = list(map(fingerprint, texts))
    component_ids = find_connected_components(
        len(texts), find_pairs_within_hamming_distance(codes, 2)
    )
    assert any(
        codes[n] != codes[component_id] for n, component_id in enumerate(component_ids)
    )
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (3, "one"), (None, "one"), (None, "has no id")]
    )
    expected_extra_rows = [
        (3, codes[3], 3),
        (None, codes[3], 3),
        (None, fingerprint("has no id"), None),
    ]
    assert_same_rows(
        group_near_duplicates(docs_df),
        [
            *zip(range(len(texts)), codes, component_ids, strict=True),
            *expected_extra_rows,
        ],
    )

    docs_df = make_documents_df(spark, [*enumerate(texts), (3, "one"), (None, "one")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_same_rows(deduplicated_df.select("doc_id"), list(zip(set(component_ids))))
    assert preserves_input_columns(docs_df, deduplicated_df)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    tied_text = prose("tied")
    unique_text = prose("own")
    null_id_text = prose("unnamed")
    rows = [
        (1, tied_text),
        (1, f" {tied_text}"),
        (2, tied_text),
        (2, unique_text),
        (None, tied_text),
        (None, null_id_text),
        (None, f"{null_id_text} "),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, None), (None, None), (None, "")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = [
        (doc_id, (text or "").strip())
        for doc_id, text in collect_tuples(deduplicated_df.select("doc_id", "text"))
    ]
    assert_same_rows(
        actual, [(1, tied_text), (2, unique_text), (None, null_id_text), (None, "")]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
