"""Tests that compare fuzzy name matching, incident clustering and depot placement with brute-force results."""

import math
import random
import unicodedata
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from civicdesk.analytics.incidents import incident_clusters
from civicdesk.analytics.recurrence import service_associations
from civicdesk.analytics.spellings import match_commune_names, match_district_names
from civicdesk.plans import insights, quality
from civicdesk.plans.inputs import read_clean
from tests import by_hand
from tests.support import (
    assert_same_rows,
    make_clean_df,
    read_input_rows,
    make_raw_df,
    collect_records,
    run_sql,
    collect_tuples,
    utc,
)

METRES_PER_DEGREE = math.radians(6_371_000)


@cache
def _normalize_text(text):
    unaccented = "".join(
        c
        for c in unicodedata.normalize("NFD", text)
        if not unicodedata.category(c).startswith("M")
    )
    return " ".join(
        "".join(c if c.isalnum() else " " for c in unaccented.lower()).split()
    )


def _is_within_edit_distance(a, b, max_edits):
    if abs(len(a) - len(b)) > max_edits or not (a and b):
        return abs(len(a) - len(b)) <= max_edits
    if a[0] == b[0]:
        return _is_within_edit_distance(a[1:], b[1:], max_edits)
    return any(
        _is_within_edit_distance(a[i:], b[j:], max_edits - 1)
        for i, j in ((1, 0), (0, 1), (1, 1))
    )


def _compute_expected_matches(spellings, registry):
    expected = []
    for spelling, n_rows in Counter(spellings).items():
        candidates = [
            (commune_id, _normalize_text(name))
            for commune_id, name in registry
            if _normalize_text(spelling)
            and _is_within_edit_distance(
                _normalize_text(spelling), _normalize_text(name), 2
            )
        ]
        ids_by_distance = [
            [
                commune_id
                for commune_id, name in candidates
                if _is_within_edit_distance(_normalize_text(spelling), name, edits)
            ]
            for edits in range(3)
        ]
        best_match = next(
            (
                (min(ids), edits, len(ids))
                for edits, ids in enumerate(ids_by_distance)
                if ids
            ),
            (None, None, 0),
        )
        expected.append((spelling, n_rows, *best_match))
    return expected


def test_spellings_match_their_nearest_official_name(spark, data_dir):
    spellings = [
        row["commune"]
        for row in read_input_rows(data_dir, "raw_requests")
        if row["commune"] is not None
    ]
    registry = [
        (row["commune_id"], row["commune"])
        for row in read_input_rows(data_dir, "commune_registry")
    ]
    assert_same_rows(
        quality.match_commune_names(spark, data_dir),
        _compute_expected_matches(spellings, registry),
    )


def test_official_commune_stats_count_each_latest_request_once(spark, data_dir):
    requests = collect_records(run_sql(data_dir, "merge_latest_requests"))
    registry = {
        row["commune_id"]: (row["commune"], row["region_name"])
        for row in read_input_rows(data_dir, "commune_registry")
    }
    spellings = {row["commune"] for row in requests} - {None}
    id_by_name = {
        row[0]: row[2]
        for row in _compute_expected_matches(
            spellings, [(key, name) for key, (name, _) in registry.items()]
        )
    }
    id_by_position = {
        row[1:3]: row[3]
        for row in collect_tuples(run_sql(data_dir, "locate_missing_communes"))
    }
    counts_by_commune = defaultdict(lambda: np.zeros(5, int))
    for row in requests:
        has_name = row["commune"] is not None
        status = _normalize_text(row["statut"])
        commune_id = (
            id_by_name[row["commune"]]
            if has_name
            else id_by_position.get((row["latitude"], row["longitude"]))
        )
        match_flags = [
            commune_id is not None and has_name,
            commune_id is not None and not has_name,
        ]
        counts_by_commune[commune_id] += [
            *match_flags,
            1,
            status in map(_normalize_text, by_hand.OPEN_STATUSES),
            status in map(_normalize_text, by_hand.CLOSED_STATUSES),
        ]
    expected = [
        (
            commune_id,
            *registry.get(commune_id, (None, None)),
            *counts.tolist(),
            float(counts[4] / counts[2] * 100),
        )
        for commune_id, counts in counts_by_commune.items()
    ]
    assert_same_rows(quality.official_commune_stats(spark, data_dir), expected)


def test_rare_district_names_match_closest_frequent_spelling(spark, sample_dir):
    district_counts = defaultdict(Counter)
    for row in collect_records(run_sql(sample_dir, "process_raw_zone")):
        commune, district = _normalize_text(row["commune"] or ""), _normalize_text(
            row["quartier"] or ""
        )
        if commune and district:
            district_counts[commune][district] += 1
    expected = []
    for commune, counts in district_counts.items():
        for typo, n in counts.items():
            frequent_names = [name for name in counts if counts[name] >= 5 * n]
            candidates = [
                (edits, -counts[name], name)
                for name in frequent_names
                for edits in (1, 2)
                if _is_within_edit_distance(typo, name, edits)
            ]
            expected += [
                (commune, typo, n, name, counts[name], edits)
                for edits, _, name in sorted(candidates)[:1]
            ]
    assert expected
    assert_same_rows(quality.match_district_names(spark, sample_dir), expected)


def test_district_names_are_matched_within_their_commune_only(spark):
    variants = [{"quartier": name} for name in ("CÉNTER", None, "", "--")] + [
        {"commune": "Amont", "quartier": "Centr"}
    ]
    matched_df = match_district_names(
        make_clean_df(spark, [{}] * 5 + variants + [{"commune": None}])
    )
    assert collect_tuples(matched_df) == [("aval", "center", 1, "centre", 5, 2)]


def test_fuzzy_matching_has_no_false_negatives_on_similar_names(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("ab𐐨", k=rng.randrange(11))) for _ in range(900)]
    registry = list(enumerate(words[:60]))
    raw_df = make_raw_df(spark, [{"commune": word} for word in words[50:]])
    matched_df = match_commune_names(
        raw_df, spark.createDataFrame(registry, "commune_id bigint, commune string")
    )
    assert_same_rows(matched_df, _compute_expected_matches(words[50:], registry))


def _great_circle_distance_metres(a, b):
    def to_unit_vector(row):
        lat = math.radians(row["latitude"])
        lon = math.radians(row["longitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2 * 6_371_000 * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)
    )


@pytest.mark.parametrize(("n_witnesses", "max_halvings"), [(1, 36), (16, 36), (1, 1)])
def test_dense_clusters_near_thresholds_match_brute_force(
    spark, monkeypatch, n_witnesses, max_halvings
):
    monkeypatch.setattr("civicdesk.analytics.incidents._MAX_HALVINGS", max_halvings)
    rng, rows = random.Random(4), []
    for site in range(24):
        for offset_metres, offset_hours in (
            (0, 0),
            (rng.uniform(112, 130), rng.choice([0, 25])),
        ):
            for _ in range(25):
                timestamp = utc(
                    2025,
                    3,
                    1 + offset_hours // 24,
                    offset_hours % 24 + rng.randrange(4),
                    rng.randrange(60),
                )
                north = site * 1000 + rng.uniform(0, 25)
                east = offset_metres + rng.uniform(0, 25)
                position = {
                    "latitude": 1 + north / METRES_PER_DEGREE,
                    "longitude": 1 + east / METRES_PER_DEGREE,
                }
                rows.append(
                    {
                        "id": f"R-{len(rows):04}",
                        "date": str(timestamp)[:19],
                        "date_ingestion": timestamp,
                        **position,
                    }
                )
    edges = [
        (a["id"], b["id"])
        for start in range(0, len(rows), 50)
        for a, b in combinations(rows[start : start + 50], 2)
        if abs(a["date_ingestion"] - b["date_ingestion"]).total_seconds() <= 86_400
        and _great_circle_distance_metres(a, b) <= 100
    ]
    components = by_hand.find_connected_components([row["id"] for row in rows], edges)
    sizes = Counter(components.values())
    assert set(sizes.values()) == {25, 50}
    clusters_df = incident_clusters(make_clean_df(spark, rows), n_witnesses=n_witnesses)
    assert_same_rows(
        clusters_df,
        [
            (request_id, cluster_id, sizes[cluster_id])
            for request_id, cluster_id in components.items()
        ],
    )


def test_service_associations_include_cross_block_pairs(spark, awkward_dir):
    pairs_df = service_associations(read_clean(spark, awkward_dir), block_size=2)
    assert_same_rows(pairs_df, run_sql(awkward_dir, "service_associations"))


def test_depot_placement_matches_ten_kmeans_iterations(spark, data_dir):
    communes = [
        row
        for row in read_input_rows(data_dir, "commune_registry")
        if isinstance(row["latitude"], float)
    ]
    communes = [
        row for row in communes if row["latitude"] and row["longitude"] is not None
    ]
    communes.sort(
        key=lambda row: (
            row["population"] is None,
            -(row["population"] or 0),
            row["commune_id"],
        )
    )
    seeds = sorted(
        (row["commune_id"], row["latitude"], row["longitude"]) for row in communes[:12]
    )
    centroids = np.array([seed[1:] for seed in seeds])
    requests = [
        row
        for row in collect_records(run_sql(data_dir, "flagged_requests"))
        if row["is_open"] and row["is_located"]
    ]
    points = np.array([(row["latitude"], row["longitude"]) for row in requests])
    points = points[
        np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1) <= 3
    ]
    for _ in range(10):
        labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        centroids = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else centroid
                for i, centroid in enumerate(centroids)
            ]
        )
    expected = [
        (seed[0], *centroids[i].tolist(), int((labels == i).sum()))
        for i, seed in enumerate(seeds)
    ]
    assert_same_rows(insights.place_crew_depots(spark, data_dir), expected)
