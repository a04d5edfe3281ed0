"""Deterministic train/test split and the result type for holdout evaluation."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import md5, when


class EvaluationResult(NamedTuple):
    """Model output with its holdout ``score`` and a naive ``baseline`` score. Both are ``None`` without test rows."""

    rows: DataFrame
    score: float | None
    baseline: float | None


def assign_split(id_column: str) -> Column:
    """Assign 3/16 of ids to ``test`` and the rest to ``train``. Hashing keeps a request's versions in one split."""
    return when(md5(id_column) < "3", "test").otherwise("train")
