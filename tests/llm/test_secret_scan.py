"""Tests for secret scanning: regex patterns, CRF inference against brute force, and tagging of unseen credentials.

All credentials in this module are fake.
"""

import random
import string
from itertools import pairwise, product

import numpy as np
import pytest

from civicdesk.llm import crf
from civicdesk.llm.secret_scan import TAGGED, bootstrap_secret_tagger, find_secrets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    preserves_input_columns,
    prose,
)
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_secret_tagger(
        make_documents_df(
            spark, [*map(prose, range(400)), *map(junk, range(40)), *EDGE_CASE_TEXTS]
        )
    )


def spans(spark, tagger, texts):
    rows = collect_tuples(
        find_secrets(make_documents_df(spark, texts), tagger)
        .select("doc_id", "secrets")
        .orderBy("doc_id")
    )
    return [[tuple(span.values()) for span in secrets] for _, secrets in rows]


def enumerate_label_sequences(emissions, transitions):
    for labels in product(range(3), repeat=len(emissions)):
        label_pairs = list(pairwise([0, *labels, 0]))
        yield sum(emissions[range(len(labels)), list(labels)]) + sum(
            transitions[pair] for pair in label_pairs
        ), labels, label_pairs


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_label_sequence(seed):
    rng = np.random.default_rng(seed)
    bounds = np.cumsum([0, *rng.integers(0, 7, 6)])
    transitions = rng.normal(0, 1.5, (3, 3))
    emissions = rng.normal(0, 3, (bounds[-1], 3)) + [seed % 5, 0, 0]
    expected = [
        label
        for start, end in pairwise(bounds)
        if start < end
        for label in max(enumerate_label_sequences(emissions[start:end], transitions))[
            1
        ]
    ]
    assert crf.viterbi(emissions, bounds, transitions).tolist() == expected


def test_forward_backward_computes_exact_expectations():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(2, 4, 3))
    transitions = rng.normal(size=(3, 3))
    lengths = np.array([4, 2])
    marginals, transition_counts = crf.forward_backward(emissions, lengths, transitions)
    for seq_idx, length in enumerate(lengths):
        scored_sequences = list(
            enumerate_label_sequences(emissions[seq_idx, :length], transitions)
        )
        normalizer = sum(np.exp(score) for score, _, _ in scored_sequences)
        for score, labels, label_pairs in scored_sequences:
            marginals[seq_idx, range(length), labels] -= np.exp(score) / normalizer
            np.subtract.at(
                transition_counts,
                tuple(zip(*label_pairs, strict=True)),
                np.exp(score) / normalizer,
            )
        assert np.allclose(marginals[seq_idx, :length], 0)
    assert np.allclose(transition_counts, 0)


def test_regex_patterns_on_boundary_cases(spark, tagger):
    cases = {
        '😀é PassWord\'  = "abc123"': [("assign", 17, 23)],
        "apikey:abc12 secret\t=abcdefg ſecret=abcdefg toKen=abcdefg".replace(
            "K", "\u212a"
        ): [],
        "token=token: abcdefgh": [],
        f"token={'a1' * 12}": [("assign", 6, 30), ("hex", 6, 30)],
        f"{'f' * 23} {'F' * 30} x{'0' * 24}": [("hex", 56, 80)],
        f"AKIA{'Z' * 15} AKIAAKIA{'Z' * 12}": [("access", 20, 40)],
        f"{LONG_TEXT} api_key=abcdef": [
            ("assign", len(LONG_TEXT) + 9, len(LONG_TEXT) + 15)
        ],
    }
    actual = spans(spark, tagger, cases)
    assert [
        [span for span in doc_spans if span[0] != TAGGED] for doc_spans in actual
    ] == list(cases.values())


def test_tagger_detects_secrets_missed_by_regex_patterns(spark, tagger):
    secret = "".join(
        random.Random(4).choices(string.ascii_letters + string.digits, k=28)
    )
    texts = [
        f"é😀 {prose(1)} {prefix}{secret} {prose(2)}"
        for prefix in ("Bearer ", "DB_PASS=", "")
    ]
    for text, doc_spans in zip(texts, spans(spark, tagger, texts), strict=True):
        assert [(kind, text[start:end][-28:]) for kind, start, end in doc_spans] == [
            (TAGGED, secret)
        ]


def test_handles_edge_case_rows_and_empty_input(spark, tagger):
    repetitive_texts = [f"{word} " * 40 for word in ("Te", "Nd", "Ed")]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *repetitive_texts]),
        (3, "one"),
        (None, "one"),
    ]
    assert (
        spans(spark, tagger, rows) == [[]] * len(rows)
        and spans(spark, tagger, []) == []
    )
    docs_df = make_documents_df(spark, [f"use ghp_{'aB3' * 12}"]).selectExpr(
        "*", "1 as secrets"
    )
    scanned_df = find_secrets(
        docs_df, bootstrap_secret_tagger(make_documents_df(spark, []), n_examples=1000)
    )
    assert preserves_input_columns(
        docs_df, scanned_df
    ) and scanned_df.first().secrets == [(TAGGED, 4, 44)]
