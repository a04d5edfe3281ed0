"""Tests for the vectorized tokenizer against a regex reference implementation."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from civicdesk.llm.tokens import byte_table, batch_by_cost, tokenize

BYTE_CLASSES = byte_table({rb"[a-zA-Z\x00\x80-\xff]": 1, rb"[.,]": 2})


@given(st.lists(st.text("aAb\x00é., \n", max_size=30), max_size=6), st.integers(-3, 3))
@settings(deadline=None, database=None)
def test_tokens_hashes_and_neighbours_match_reference(texts, offset):
    tokens = tokenize(pa.array(["skipped", *texts])[1:], BYTE_CLASSES, single=2)
    expected = [
        re.findall(rb"[a-zA-Z\x00\x80-\xff]+|[.,]", text.encode()) for text in texts
    ]
    words = [
        tokens.data[start:end].tobytes()
        for start, end in zip(tokens.starts, tokens.ends, strict=True)
    ]
    assert words == sum(expected, []) and np.diff(tokens.bounds).tolist() == list(
        map(len, expected)
    )
    for ignore_case, normalized_words in (
        (False, words),
        (True, [word.lower() for word in words]),
    ):
        hashes = tokens.hashes(ignore_case).tolist()
        assert (
            len(set(hashes))
            == len(set(normalized_words))
            == len(set(zip(hashes, normalized_words, strict=True)))
        )
    neighbour_lengths = [
        len(dict(enumerate(doc_tokens)).get(i + offset, ""))
        for doc_tokens in expected
        for i in range(len(doc_tokens))
    ]
    assert (
        tokens.neighbours(tokens.ends - tokens.starts, offset).tolist()
        == neighbour_lengths
    )


def test_batch_by_cost_covers_all_items_and_bounds_batch_cost():
    costs = np.array([3, 50, 1, 1, 9, 2, 2, 7])
    batches = [costs[indices] for indices in batch_by_cost(costs, 10)]
    assert np.concatenate(batches).tolist() == costs.tolist() and all(
        batch[1:].sum() < 10 for batch in batches
    )
