"""Tests for source mixing: capped targets, token allocation against brute force, and sampled token totals."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col

from civicdesk.llm.mixing import capped_targets, mix_sources, allocate_tokens
from civicdesk.llm.queries import build_weighted_mix
from tests.llm.corpus import make_documents_df, preserves_input_columns, prose
from tests.support import get_physical_plan, collect_tuples

SCHEMA = "doc_id long, sources array<string>, tokens long"


def mix_and_collect(docs_df, weights, **options):
    mix = mix_sources(docs_df, col("sources"), col("tokens"), weights, **options)
    return mix, collect_tuples(
        mix.rows.select("doc_id", "sources", "tokens", mix.credits).orderBy("doc_id")
    )


def test_capped_targets_redistributes_excess():
    targets = capped_targets(
        {"a": 5, "b": 2, "c": 1, None: 1},
        {"a": 10, "b": 30, "c": 500, None: 500, "d": 9},
        100,
    )
    assert targets == {"a": 10, "b": 30, "c": 30, None: 30, "d": 0}


@pytest.mark.parametrize("seed", range(25))
def test_allocate_tokens_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = rng.sample([("a",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3)
    sizes = {p: rng.choice([4, 8]) for p in patterns}
    quotas = {source: rng.randint(0, 7) for source in "abc"}

    def score_allocation(amounts):
        used = {
            pattern: sum(n for (p, _), n in amounts.items() if p == pattern)
            for pattern in patterns
        }
        allocated = {
            source: sum(n for (_, s), n in amounts.items() if s == source)
            for source in quotas
        }
        if any(used[p] > sizes[p] for p in patterns) or any(
            allocated[s] > quotas[s] for s in quotas
        ):
            return -1, 0
        return sum(used.values()), -sum(
            4 * token // sizes[p] + 1 for p in patterns for token in range(used[p])
        )

    arcs = [(pattern, source) for pattern in patterns for source in pattern]
    allocations = product(
        *(range(min(sizes[pattern], quotas[source]) + 1) for pattern, source in arcs)
    )
    flows = allocate_tokens(sizes, quotas, max_epochs=1)
    assert all(source in pattern for source in flows for pattern in flows[source])
    best_score = max(
        score_allocation(dict(zip(arcs, amounts, strict=True)))
        for amounts in allocations
    )
    assert (
        score_allocation(
            {(pattern, source): flows[source][pattern] for pattern, source in arcs}
        )
        == best_score
    )


def test_overlapping_sources_meet_targets_deterministically(spark):
    rng = random.Random(2)
    memberships = [
        ["web"],
        ["web"],
        ["web", "news"],
        ["news", "web", "news"],
        ["books"],
        [None],
        ["books", None],
    ]
    docs_df = make_documents_df(
        spark,
        [(n, rng.choice(memberships), rng.randint(1, 40)) for n in range(6000)],
        SCHEMA,
    )
    weights = {"web": 1, "news": 6, "books": 2, None: 1}
    mix, rows = mix_and_collect(docs_df, weights, budget_share=1.1)
    assert mix.targets["news"] == 2 * mix.source_sizes["news"]
    assert sum(mix.targets.values()) == pytest.approx(1.1 * sum(row[2] for row in rows))
    sampled_tokens = Counter()
    for _, sources, tokens, credits in rows:
        assert len(credits) <= 2 and set(credits) <= set(sources)
        for source in credits:
            sampled_tokens[source] += tokens
    assert all(
        abs(sampled_tokens[source] - target) <= 80
        for source, target in mix.targets.items()
    )
    assert mix_and_collect(docs_df.repartition(7), weights, budget_share=1.1)[1] == rows
    assert mix_and_collect(docs_df, weights, budget_share=1.1, seed=1)[1] != rows
    assert mix.copies().count() == sum(
        len(row[3]) for row in rows
    ) and preserves_input_columns(docs_df, mix.copies())


def test_handles_edge_case_rows(spark):
    rows = [
        (None, ["a"], 5),
        (1, ["a"], 10**12),
        (2, ["a"], 5),
        (2, ["a"], 5),
        (3, ["a"], None),
        (4, ["a"], 0),
    ]
    rows += [(5, None, 5), (6, [], 5), (7, ["unweighted"], 5), (8, ["wordless"], 0)]
    _, result = mix_and_collect(
        make_documents_df(spark, rows, SCHEMA), {"a": 1, "wordless": 1}, budget_share=9
    )
    assert [len(row[3]) for row in result] == [2, 2, 2, 2, 0, 0, 0, 0, 0, 0]


def test_meets_targets_with_null_or_duplicate_ids(spark):
    ids = {"a": range(300), "b": [None] * 300, "c": [7] * 300}
    rows = [
        (doc_id, prose(f"{source} {n}", 10), source)
        for source in ids
        for n, doc_id in enumerate(ids[source])
    ]
    mix = build_weighted_mix(
        make_documents_df(spark, rows, "doc_id long, text string, source string")
    )
    assert mix.targets == pytest.approx({"a": 6000, "b": 5000, "c": 2500})
    assert dict(collect_tuples(mix.copies().groupBy("source").count())) == {
        "a": 600,
        "b": 500,
        "c": 250,
    }


def test_copies_plan_tokenizes_text_once(spark):
    docs_df = make_documents_df(
        spark,
        [(n, prose(n), "a") for n in range(8)],
        "doc_id long, text string, source string",
    )
    assert get_physical_plan(build_weighted_mix(docs_df).copies()).count("split(") == 1


def test_handles_empty_input_and_enforces_max_patterns(spark):
    assert mix_and_collect(make_documents_df(spark, [], SCHEMA), {"a": 1})[1] == []
    with pytest.raises(ValueError, match="max_patterns"):
        mix_and_collect(
            make_documents_df(spark, [(n, [str(n)], 1) for n in range(4)], SCHEMA),
            {},
            max_patterns=3,
        )
