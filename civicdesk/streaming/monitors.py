"""Streaming monitors for duplicate deliveries, request surges and overdue requests.

Each monitor maintains an aggregate table and upserts the rows that a batch changes, so replaying a batch is
idempotent. None uses a watermark, because late rows must always be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    sha2,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unhex,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from civicdesk.analytics.lifecycle import is_status_report, read_deliveries
from civicdesk.analytics.recurrence import PROBLEM_KEY_COLUMNS
from civicdesk.functions.dates import MICROS_PER_HOUR
from civicdesk.functions.json_text import canonical_object
from civicdesk.functions.status import is_closed
from civicdesk.operators.clean import clean_requests, require_fields
from civicdesk.operators.intake import FEED_ORDER
from civicdesk.operators.skew import evaluate_once, fits_broadcast, estimate_task_count
from civicdesk.sources.scratch import materialize
from civicdesk.sources.tables import KeyedTable, WriterProgress, Table
from civicdesk.streaming.batches import for_each_batch

_EVENT_TIME_KEY = "latest_delivery"

# A surge window spans four six-hour slots. Observations are partitioned into twelve-week periods.
_SLOT_SECONDS = 6 * 3600
_SLOTS_PER_WINDOW = 4
_SLOTS_PER_PERIOD = 336
_SLOTS_PER_WEEK = 28
_OBSERVATIONS_PER_TASK = 200_000


def stream_dedup_deliveries(
    feed: DataFrame, table_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the feed by JSON value, tracking each value's first delivery, last delivery time and delivery count.

    The state stores a SHA-256 ``fingerprint`` of each document's canonical text, never the document itself.
    """
    fingerprint = unhex(sha2(canonical_object("doc"), 256))
    delivery_stats = (
        feed.select(*FEED_ORDER, evaluate_once(fingerprint).alias("fingerprint"))
        .filter("fingerprint is not null")
        .groupBy("fingerprint")
        .agg(
            F.min(struct(*FEED_ORDER)).alias("first"),
            F.max("sent_at").alias("last_sent_at"),
            count("*").alias("n_deliveries"),
        )
        .selectExpr(
            "fingerprint",
            "first.feed_id",
            "first.sent_at as first_sent_at",
            "last_sent_at",
            "n_deliveries",
        )
    )
    documents_table = KeyedTable(feed.sparkSession, table_path, ["fingerprint"])
    return for_each_batch(
        delivery_stats,
        lambda batch, _: documents_table.upsert(batch),
        checkpoint,
        every,
        "update",
    )


def _explode_weeks(observations: DataFrame) -> DataFrame:
    """Emit each observation once per week in which one of its windows starts. Most produce a single row."""
    first_week, last_week = (
        floor((col("slot") - offset) / _SLOTS_PER_WEEK)
        for offset in (_SLOTS_PER_WINDOW - 1, 0)
    )
    return observations.select(
        *PROBLEM_KEY_COLUMNS,
        "id",
        "slot",
        explode(sequence(first_week, last_week)).alias("week"),
    )


def _explode_windows(observations: DataFrame) -> DataFrame:
    """Emit each observation once per window that contains it and starts in its ``week``, keyed by ``first_slot``."""
    windows = observations.withColumn(
        "first_slot", explode(sequence(col("slot") - _SLOTS_PER_WINDOW + 1, "slot"))
    )
    return windows.filter(floor(col("first_slot") / _SLOTS_PER_WEEK) == col("week"))


def _recount_affected_windows(
    new_observations: DataFrame, history: DataFrame
) -> DataFrame:
    """Recompute ``n_requests`` for each window with a new observation. Windows are exploded only after the shuffle."""
    week_keys = [*PROBLEM_KEY_COLUMNS, "week"]
    new_by_week = _explode_weeks(new_observations)
    history_by_week = _explode_weeks(history)
    if fits_broadcast(new_by_week.select(*week_keys)):
        history_by_week = history_by_week.join(
            broadcast(new_by_week.select(*week_keys)), week_keys, "left_semi"
        )
    # The history already includes the new observations, so these rows only mark the affected windows.
    markers = new_by_week.drop("id").withColumn("touched", lit(True))
    observations = history_by_week.unionByName(markers, allowMissingColumns=True)
    return (
        _explode_windows(
            observations.repartition(
                estimate_task_count(history, _OBSERVATIONS_PER_TASK), *week_keys
            )
        )
        .groupBy(*week_keys, "first_slot")
        .agg(
            count_distinct("id").alias("n_requests"),
            bool_or("touched").alias("touched"),
        )
        .filter("touched")
        .select(
            *PROBLEM_KEY_COLUMNS,
            timestamp_seconds(col("first_slot") * _SLOT_SECONDS).alias("window_start"),
            "n_requests",
        )
    )


def stream_surge_alerts(
    raw: DataFrame,
    alerts_path: str,
    observations_path: str,
    checkpoint: str,
    every: str | None = None,
    min_requests: int = 5,
) -> StreamingQuery:
    """Maintain one alert per district, service and 24-hour window with at least ``min_requests`` distinct ids.

    Windows slide by six hours so that a surge around midnight is not split. The table at ``observations_path``
    has a row per problem, id and slot. A batch recounts only the windows it affects, reading only their periods.
    """

    def process_batch(batch: DataFrame, progress: WriterProgress) -> None:
        requests = require_fields(clean_requests(batch), ["commune", "quartier"])
        slot = floor(unix_seconds("date_demande") / _SLOT_SECONDS)
        new_observations = requests.select(
            *PROBLEM_KEY_COLUMNS,
            "id",
            slot.alias("slot"),
            floor(slot / _SLOTS_PER_PERIOD).alias("period"),
        )
        new_observations = materialize(new_observations.distinct())
        history = (
            Table(batch.sparkSession, observations_path)
            .append(new_observations.hint("rebalance", "period"), progress, ["period"])
            .read()
        )
        period_bounds = [
            floor((col("slot") + sign * (_SLOTS_PER_WINDOW - 1)) / _SLOTS_PER_PERIOD)
            for sign in (-1, 1)
        ]
        periods = new_observations.agg(
            array_union(*map(collect_set, period_bounds))
        ).first()[0]
        surges = _recount_affected_windows(
            new_observations, history.filter(col("period").isin(periods))
        ).filter(col("n_requests") >= min_requests)
        KeyedTable(
            batch.sparkSession, alerts_path, [*PROBLEM_KEY_COLUMNS, "window_start"]
        ).upsert(surges)

    return for_each_batch(raw, process_batch, checkpoint, every)


def _update_overdue(
    updates: DataFrame, pending_table: KeyedTable, overdue_table: KeyedTable
) -> None:
    """Update overdue flags for requests that a batch changed, and for those that became due as event time advanced.

    The event time, in microseconds, is committed with the flags. An overdue request is removed from the pending
    table only after it has been flagged, so a batch replayed after a restart finds it again.
    """
    updates = materialize(updates)
    previous_event_time = overdue_table.position(_EVENT_TIME_KEY)
    event_time = updates.agg(
        greatest(F.max(unix_micros("last_sent_at")), lit(previous_event_time))
    ).first()[0]
    is_due = unix_micros("due_at") < event_time
    closed_in_time = expr("closed_at <= due_at")
    newly_due = pending_table.read(or_empty=updates.schema).filter(is_due)
    due_without_updates = newly_due.join(
        updates.hint("merge"), "request_key", "left_anti"
    )
    candidates = materialize(
        updates.filter("request_key is not null").unionByName(due_without_updates)
    )
    progress = (
        None
        if event_time == previous_event_time
        else WriterProgress(_EVENT_TIME_KEY, event_time)
    )
    overdue_table.upsert(
        candidates.filter(is_due).drop("last_sent_at"),
        remove_if=closed_in_time,
        progress=progress,
    )
    pending_table.upsert(candidates, remove_if=is_due | closed_in_time)


def stream_overdue_requests(
    feed: DataFrame,
    overdue_path: str,
    pending_path: str,
    checkpoint: str,
    every: str | None = None,
    due_hours: int = 720,
) -> StreamingQuery:
    """Maintain a table at ``overdue_path`` of requests not closed within ``due_hours`` of their first report.

    Event time is the maximum ``sent_at`` received so far. A late-arriving report of an on-time closure clears the
    flag. The table at ``pending_path`` holds only requests that could become due without another message: the
    unclosed ones from the last ``due_hours``. The cost of scanning it therefore does not grow with the feed's history.
    """
    due_at = timestamp_micros(unix_micros("opened_at") + due_hours * MICROS_PER_HOUR)
    request_states = (
        read_deliveries(feed)
        # Deliveries without a status still advance event time. They are grouped under the null key.
        .groupBy(when(is_status_report(), col("request_key")).alias("request_key"))
        .agg(
            F.min("sent_at").alias("opened_at"),
            F.min(when(is_closed(), col("sent_at"))).alias("closed_at"),
            F.max(struct(*FEED_ORDER, "statut")).alias("last"),
        )
        .withColumns(
            {
                "due_at": due_at,
                "last_statut": col("last.statut"),
                "last_sent_at": col("last.sent_at"),
            }
        )
        .select(
            "request_key",
            "opened_at",
            "due_at",
            "closed_at",
            "last_statut",
            "last_sent_at",
        )
    )
    tables = [
        KeyedTable(feed.sparkSession, path, ["request_key"])
        for path in (pending_path, overdue_path)
    ]
    return for_each_batch(
        request_states,
        lambda batch, _: _update_overdue(batch, *tables),
        checkpoint,
        every,
        "update",
    )
