"""Tests that sketch estimates match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from civicdesk.analytics import sketches
from civicdesk.plans.inputs import read_clean
from tests.support import collect_records, collect_tuples


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "overflowing"])
def clean(request, spark):
    if request.param != "overflowing":
        return read_clean(spark, request.getfixturevalue(request.param))
    # Generate enough distinct values to exceed the capacity of every sketch.
    return spark.range(150_000, numPartitions=3).selectExpr(
        "string(id div 2) as id",
        "'Aval' as commune",
        "string(if(rand(1) < 0.5, floor(1 / rand(2)), -id)) as quartier",
        "'eau' as type_service",
        "2023 + int(rand(3) * 3) as annee",
        "'mobile' as source_donnees",
        "timestamp_seconds(1740000000 - bigint(1000 / rand(4))) as date_demande",
        "timestamp_seconds(1740000000) as date_ingestion",
    )


def test_distinct_id_estimates_are_within_error_bound(clean):
    ids = defaultdict(list)
    for commune, year, request_id in collect_tuples(
        clean.filter("commune is not null").select("commune", "annee", "id")
    ):
        ids[commune, year].append(request_id)
        ids[commune, None].append(request_id)
    estimates = collect_tuples(
        sketches.estimate_distinct_ids(sketches.distinct_id_summaries(clean))
    )
    assert len(estimates) == len(ids)
    for commune, year, n_rows, approx_ids in estimates:
        assert n_rows == len(ids[commune, year])
        assert approx_ids == pytest.approx(len(set(ids[commune, year])), rel=0.05)


def test_ingestion_delay_percentiles_are_within_rank_error_bound(clean):
    delays = defaultdict(list)
    for row in collect_records(clean):
        delay = row["date_ingestion"] - row["date_demande"]
        delays[
            row["source_donnees"], row["date_ingestion"].date().replace(day=1)
        ].append(delay.days * 86_400 + delay.seconds)
    estimates = collect_tuples(sketches.approx_ingestion_delay(clean))
    assert len(estimates) == len(delays)
    for source, month, n, *percentiles in estimates:
        sorted_delays = sorted(delays[source, month])
        tolerance = 0.005 * n + 1
        assert n == len(sorted_delays) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert value in sorted_delays
            assert (
                bisect_left(sorted_delays, value) + 1 - tolerance
                <= quantile * n
                <= bisect_right(sorted_delays, value) + tolerance
            )


def test_frequent_problem_counts_are_within_error_bound(clean):
    exact_counts = Counter(
        collect_tuples(clean.select("commune", "quartier", "type_service").dropna())
    )
    estimates = collect_tuples(sketches.approx_frequent_problems(clean))
    total = exact_counts.total()
    assert {problem for problem, n in exact_counts.items() if n >= 0.001 * total} <= {
        row[:3] for row in estimates
    }
    for *problem, approx_requests, n_total in estimates:
        assert n_total == total and exact_counts[tuple(problem)] >= 0.0005 * total
        assert abs(approx_requests - exact_counts[tuple(problem)]) <= 0.0005 * total
