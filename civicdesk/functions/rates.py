"""Compute percentages from counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, try_divide


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100``, unrounded, or null if ``denominator`` is 0."""
    return try_divide(numerator, denominator) * 100


def rounded_percentage(numerator: Column, denominator: Column) -> Column:
    """Return the percentage as decimal(5,2), rounded half up in integer arithmetic to avoid float error on ties."""
    basis_points = call_function(
        "div", numerator * 20_000 + denominator, denominator * 2
    )
    return (basis_points.cast("decimal(7,0)") / 100).cast("decimal(5,2)")
