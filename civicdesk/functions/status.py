"""Classify request statuses as open or closed by exact match. Unlisted statuses are neither."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from civicdesk.functions.text import fold_words


class Vocabulary(NamedTuple):
    """The status values that count as open and as closed."""

    open: tuple[str, ...]
    closed: tuple[str, ...]


# Status values used by the summary tables, and the subset used by the commune report.
SUMMARY_STATUSES = Vocabulary(
    open=("ouverte", "open", "ouvert", "pending", "en_cours"),
    closed=("fermée", "closed", "resolu", "terminé"),
)
REPORT_STATUSES = Vocabulary(
    open=("ouverte", "open", "pending"),
    closed=("closed", "fermée", "resolu"),
)
FOLDED_STATUSES = Vocabulary(*map(fold_words, SUMMARY_STATUSES))


def is_open(
    column: str = "statut", vocabulary: Vocabulary = SUMMARY_STATUSES
) -> Column:
    """Return whether the status is in ``vocabulary.open``."""
    return col(column).isin(*vocabulary.open)


def is_closed(
    column: str = "statut", vocabulary: Vocabulary = SUMMARY_STATUSES
) -> Column:
    """Return whether the status is in ``vocabulary.closed``."""
    return col(column).isin(*vocabulary.closed)


def classify_status(
    column: str = "statut", vocabulary: Vocabulary = SUMMARY_STATUSES
) -> Column:
    """Classify the status as ``open``, ``closed`` or ``other``."""
    return (
        when(is_open(column, vocabulary), "open")
        .when(is_closed(column, vocabulary), "closed")
        .otherwise("other")
    )
