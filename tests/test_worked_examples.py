"""Check analytics against hand-computed results, including boundary cases. All requests are synthetic."""

import json
from collections import Counter
from datetime import date, timedelta

import pytest

from civicdesk import schemas
from civicdesk.analytics import demand, lifecycle, recurrence, resolution, zones
from civicdesk.operators import reports
from civicdesk.operators.summaries import stats_by_type_location
from civicdesk.session import create_literal_df
from tests.support import (
    assert_same_rows,
    make_clean_df,
    make_raw_df,
    collect_tuples,
    utc,
)


def timestamp_at_hour(n_hours):
    return utc(2025, 1, 1) + timedelta(hours=n_hours)


def make_dated_row(n_hours, **columns):
    return {"date": str(timestamp_at_hour(n_hours))[:19], **columns}


@pytest.fixture(scope="module")
def feed(spark):
    """A closes after exactly a day and reopens, B opens and closes at the same time, C never closes, and D starts closed."""
    events = [
        (24, {"_id": "A", "status": "closed"}),
        (0, {"_id": "A", "status": "open", "type": "eau"}),
        (6, {"_id": "A", "status": "open", "type": "voirie"}),
        (30, {"_id": "A", "status": "pending"}),
        (1, {"request_id": "B", "state": "open", "service": "eau"}),
        (1, {"request_id": "B", "state": "closed"}),
        (25, {"event": {"id": "C"}, "statut": "open", "type": "eau"}),
        (49, {"_id": "C", "statut": "rejetée"}),
        (2, {"_id": "D", "status": "resolu"}),
        (72, {"_id": "E", "type": "no status, but the latest time"}),
    ]
    rows = [
        (feed_id, timestamp_at_hour(hour), json.dumps(doc))
        for feed_id, (hour, doc) in enumerate(events)
    ]
    return create_literal_df(spark, rows, schemas.REQUEST_FEED)


def test_status_history(feed):
    expected = [
        ("A", 1, "open", timestamp_at_hour(0), timestamp_at_hour(24), 2),
        ("A", 2, "closed", timestamp_at_hour(24), timestamp_at_hour(30), 1),
    ]
    expected += [
        ("A", 3, "pending", timestamp_at_hour(30), None, 1),
        ("D", 1, "resolu", timestamp_at_hour(2), None, 1),
    ]
    expected += [
        ("B", 1, "open", timestamp_at_hour(1), timestamp_at_hour(1), 1),
        ("B", 2, "closed", timestamp_at_hour(1), None, 1),
    ]
    expected += [
        ("C", 1, "open", timestamp_at_hour(25), timestamp_at_hour(49), 1),
        ("C", 2, "rejetée", timestamp_at_hour(49), None, 1),
    ]
    assert_same_rows(lifecycle.status_history(feed), expected)


def test_status_transitions(feed):
    expected = [
        ("open", "closed", 2, 2, 2 / 3, 12.0),
        ("open", "rejetée", 1, 1, 1 / 3, 24.0),
    ]
    assert_same_rows(
        lifecycle.status_transitions(feed),
        [*expected, ("closed", "pending", 1, 1, 1.0, 6.0)],
    )


def test_time_to_close(feed):
    assert_same_rows(
        lifecycle.time_to_close(feed),
        [("eau", 3, 2, 1, 12.0, 21.6), (None, 1, 1, 0, 0.0, 0.0)],
    )


def test_closure_curve(feed):
    assert_same_rows(
        lifecycle.closure_curve(feed), [(0, 4, 2, 0, 0.5), (1, 2, 1, 1, 0.25)]
    )


def test_daily_backlog(feed):
    expected = [
        (date(2025, 1, 1), 2, 1, 1),
        (date(2025, 1, 2), 2, 1, 2),
        (date(2025, 1, 3), 0, 1, 1),
    ]
    assert_same_rows(lifecycle.daily_backlog(feed), expected)


def test_spike_requires_more_than_three_stddevs_above_28_day_mean(spark):
    # The baseline has a mean of 2 requests per day and a stddev of 2. The burst on day -29 is just outside the window.
    baseline_days = [-29] * 50 + [day for day in range(-28, 0, 2) for _ in range(4)]
    days_by_commune = {
        "on the line": baseline_days + [0] * 8,
        "above": baseline_days + [0] * 9,
        "four": [0] * 4,
        "five": [0] * 5,
    }
    clean_df = make_clean_df(
        spark,
        [
            make_dated_row(24 * day, commune=name)
            for name, days in days_by_commune.items()
            for day in days
        ],
    )
    spikes_df = (
        demand.demand_spikes(clean_df)
        .filter("request_day = '2025-01-01'")
        .drop("type_service", "request_day")
    )
    assert_same_rows(spikes_df, [("above", 9, 2.0, 2.0), ("five", 5, 0.0, 0.0)])


def test_gap_of_exactly_48_hours_does_not_split_episode(spark):
    rows = [
        make_dated_row(0, id="A"),
        make_dated_row(48, id="B", source_donnees="guichet"),
        make_dated_row(48, id="B"),
    ]
    rows += [
        make_dated_row(96 + 1 / 3600, id="C"),
        make_dated_row(97, id="C"),
        make_dated_row(97, id="D", quartier=None),
    ]
    episodes_df = recurrence.repeat_report_episodes(make_clean_df(spark, rows))
    assert_same_rows(
        episodes_df,
        [("Aval", "Centre", "eau", timestamp_at_hour(0), timestamp_at_hour(48), 2, 2)],
    )


def test_diagonally_adjacent_cells_at_twice_the_mean_form_one_zone(spark):
    cell_counts = {
        (-1, 5): 4,
        (0, 6): 4,
        (0, 8): 4,
        (1, 7): 3,
        **{(9, x): 1 for x in range(7)},
    }
    rows = [
        {"latitude": (y + 0.5) / 100, "longitude": (x + 0.5) / 100}
        for y, x in Counter(cell_counts).elements()
    ]
    hotspots_df = zones.hotspot_zones(
        make_clean_df(spark, [*rows, {"latitude": 0.0, "longitude": 0.0}])
    )
    assert_same_rows(
        hotspots_df,
        [(-1, 5, 4, -1, 5, 2, 8), (0, 6, 4, -1, 5, 2, 8), (0, 8, 4, 0, 8, 1, 4)],
    )


def test_age_bucket_bounds_are_inclusive(spark):
    rows = [
        make_dated_row(23 - 24 * age, date_ingestion=timestamp_at_hour(0))
        for age in (-3, 7, 8, 30, 31, 90, 91)
    ]
    rows += [
        make_dated_row(
            -9000, id="X", date_ingestion=timestamp_at_hour(hour), statut=status
        )
        for hour, status in ((-2, "open"), (-1, "closed"))
    ]
    assert collect_tuples(resolution.open_request_ageing(make_raw_df(spark, rows))) == [
        ("Aval", 7, 2, 2, 2, 1, 91)
    ]


def test_top_k_breaks_ties_by_ascending_code_point(spark):
    commune_counts = {"é": 11, "a": 11, "Z": 11, "big": 12, "ten": 10, None: 20}
    clean_df = make_clean_df(
        spark,
        [
            {"commune": name, "statut": "closed"}
            for name, n in commune_counts.items()
            for _ in range(n)
        ],
    )
    summary_df = stats_by_type_location(clean_df)
    expected_top_communes = [("big",), ("Z",), ("a",)]
    assert (
        collect_tuples(reports.top_communes(clean_df, k=3).select("commune"))
        == expected_top_communes
    )
    assert (
        collect_tuples(reports.open_closed_by_commune(clean_df, k=3).select("commune"))
        == expected_top_communes
    )
    assert (
        collect_tuples(reports.top_type_locations(summary_df, k=3).select("commune"))
        == expected_top_communes
    )
    assert collect_tuples(
        reports.best_resolution(summary_df, k=4).select("commune")
    ) == [("Z",), ("a",), ("big",), ("é",)]
