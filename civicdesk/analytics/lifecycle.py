"""The life of a request, rebuilt from the status reports in the feed, which the upsert overwrites.

Only the questions about neighbouring reports sort them. First and last reports are aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    product,
    struct,
    unix_micros,
    when,
)

from civicdesk.functions.dates import MICROS_PER_HOUR, utc_date
from civicdesk.functions.json_fields import (
    identifier_value,
    parse_object,
    simplified,
    string_value,
)
from civicdesk.functions.json_text import IDENTIFIER, STRING
from civicdesk.functions.status import is_closed, is_open
from civicdesk.operators.harmonize import FIELD_MAPPING
from civicdesk.operators.intake import FEED_ORDER
from civicdesk.operators.ordered import (
    OrderedGroups,
    following,
    group_sum,
    previous,
    running_sum,
)
from civicdesk.operators.skew import evaluate_once, use_all_cores
from civicdesk.sources.scratch import materialize

KEY_PATHS = ("_id", "event.id", "request_id")
STATUS_PATHS = tuple(candidate.path for candidate in FIELD_MAPPING["statut"])
TYPE_PATHS = tuple(candidate.path for candidate in FIELD_MAPPING["type"])


def read_deliveries(feed: DataFrame, with_type: bool = False) -> DataFrame:
    """Each delivery with the ``request_key``, ``statut`` and optionally ``type_service`` that it states, or nulls."""
    sources = {
        "request_key": KEY_PATHS,
        "statut": STATUS_PATHS,
        **({"type_service": TYPE_PATHS} if with_type else {}),
    }

    def stated(name: str) -> Column:
        read = identifier_value if name == "request_key" else string_value
        return coalesce(*(read(col(f"doc.{path}")) for path in sources[name])).alias(
            name
        )

    types = {path: "variant" for paths in sources.values() for path in paths}
    text = simplified(
        col("doc"),
        {path: IDENTIFIER if path in KEY_PATHS else STRING for path in types},
    )
    return (
        use_all_cores(feed, "feed_id")
        .withColumn("doc", text)
        .select(
            *FEED_ORDER, evaluate_once(parse_object(col("doc"), types)).alias("doc")
        )
        .select(
            *FEED_ORDER, evaluate_once(struct(*map(stated, sources))).alias("stated")
        )
        .select(*FEED_ORDER, "stated.*")
    )


def is_status_report() -> Column:
    """Whether a row of ``read_deliveries`` names both a request and its status."""
    return expr("request_key is not null and statut is not null")


def status_reports(feed: DataFrame, with_type: bool = False) -> DataFrame:
    """The deliveries that report a request's status."""
    return read_deliveries(feed, with_type).filter(is_status_report())


def _reports_in_order(feed: DataFrame) -> OrderedGroups:
    return OrderedGroups(materialize(status_reports(feed)), ["request_key"], FEED_ORDER)


def _hours_between(start: str, end: str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def status_history(feed: DataFrame) -> DataFrame:
    """One row per unbroken run of a status in a request's reports, valid until the next run starts."""
    reports, one = _reports_in_order(feed), lit(1)
    numbered = reports.annotate(
        before=previous(col("statut")),
        report_no=running_sum(one),
        n_total=group_sum(one),
    )
    runs = reports.annotate(
        numbered.filter("statut is distinct from before"),
        version_no=running_sum(one),
        next_run=following(struct("sent_at", "report_no")),
    )
    return runs.selectExpr(
        "request_key",
        "int(version_no) as version_no",
        "statut",
        "sent_at as valid_from",
        "next_run.sent_at as valid_to",
        "coalesce(next_run.report_no, n_total + 1) - report_no as n_reports",
    )


def status_transitions(feed: DataFrame) -> DataFrame:
    """Each move from one status to another: how often, in how many requests, and after what wait in the first."""
    reports = _reports_in_order(feed)
    run_starts = reports.annotate(before=previous(col("statut"))).filter(
        "statut is distinct from before"
    )
    moves = (
        reports.annotate(run_starts, since=previous(col("sent_at")))
        .filter("before is not null")
        .groupBy(col("before").alias("from_statut"), col("statut").alias("to_statut"))
        .agg(
            count("*").alias("n_transitions"),
            count_distinct("request_key").alias("n_requests"),
            avg(_hours_between("since", "sent_at")).alias("mean_wait_hours"),
        )
    )
    return moves.selectExpr(
        "from_statut",
        "to_statut",
        "n_transitions",
        "n_requests",
        "n_transitions / sum(n_transitions) over (partition by from_statut) as share",
        "mean_wait_hours",
    )


def daily_backlog(feed: DataFrame) -> DataFrame:
    """Per day with reports: the requests that became open, those that ceased to be, and those open at its end."""
    flows = (
        _reports_in_order(feed)
        .annotate(was_open=previous(is_open()))
        .withColumn("now_open", is_open())
        .groupBy(utc_date("sent_at").alias("report_day"))
        .agg(
            expr("count_if(now_open and was_open is not true) as n_entered"),
            expr("count_if(was_open and not now_open) as n_left"),
        )
    )
    # The calendar bounds this window: it sees one row per day.
    return flows.selectExpr(
        "*", "sum(n_entered - n_left) over (order by report_day) as backlog"
    )


def _percentile(fraction: float) -> Column:
    """Interpolate in a histogram of ``hours`` whose rows know how many of ``n_closed`` values lie ``up_to`` them."""
    position = f"{fraction}D * (n_closed - 1)"
    below = f"min(hours) filter (where up_to > floor({position}))"
    above = f"min(hours) filter (where up_to > ceil({position}))"
    return expr(f"{below} + ({above} - {below}) * max({position} - floor({position}))")


def time_to_close(feed: DataFrame) -> DataFrame:
    """Per service: requests, closed and reopened ones, and the exact median and 90th percentile of hours to close.

    The percentiles come from a running count over the sorted closing times, so that no service's
    times are gathered in one place.
    """
    position = struct(*FEED_ORDER)
    requests = (
        status_reports(feed, with_type=True)
        .groupBy("request_key")
        .agg(
            F.min(struct(*FEED_ORDER, "type_service")).alias("first"),
            F.min(when(is_closed(), position)).alias("closing"),
            F.max(when(is_open(), position)).alias("last_open"),
        )
    )
    histogram = requests.groupBy(
        "first.type_service",
        _hours_between("first.sent_at", "closing.sent_at").alias("hours"),
    ).agg(expr("count(*) as n"), expr("count_if(last_open > closing) as n_reopened"))
    closed = expr("if(hours is null, 0, n)")
    return (
        OrderedGroups(materialize(histogram), ["type_service"], ["hours"])
        .annotate(up_to=running_sum(closed), n_closed=group_sum(closed))
        .groupBy("type_service")
        .agg(
            F.sum("n").alias("n_requests"),
            F.sum(closed).alias("n_closed"),
            F.sum("n_reopened").alias("n_reopened"),
            _percentile(0.5).alias("median_hours"),
            _percentile(0.9).alias("p90_hours"),
        )
    )


def closure_curve(feed: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate of the share of requests still unresolved after each number of days.

    A request that is not closed yet counts as observed until the feed's last delivery.
    """
    observed_until = coalesce("closed_at", feed.agg(F.max("sent_at")).scalar())
    age = unix_micros(observed_until) - unix_micros("opened_at")
    ages = (
        status_reports(feed)
        .groupBy("request_key")
        .agg(
            F.min("sent_at").alias("opened_at"),
            F.min(when(is_closed(), col("sent_at"))).alias("closed_at"),
        )
        .withColumn(
            "age_days", call_function("div", age, lit(24 * MICROS_PER_HOUR)).cast("int")
        )
        .groupBy("age_days")
        .agg(
            count("closed_at").alias("n_closed"),
            count_if(isnull("closed_at")).alias("n_censored"),
        )
    )
    # The calendar bounds these windows: they see one row per day of age.
    at_risk = ages.selectExpr(
        "age_days",
        "sum(n_closed + n_censored) over (order by age_days desc) as n_at_risk",
        "n_closed",
        "n_censored",
    )
    surviving = product(expr("1 - n_closed / n_at_risk")).over(
        Window.orderBy("age_days")
    )
    return at_risk.withColumn("unresolved_share", surviving)
