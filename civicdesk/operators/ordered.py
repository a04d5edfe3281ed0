"""Window functions over groups that may be too large for one task.

A standard window sorts each group in a single task. This module uses a small sample to detect
oversized groups and range-partitions them into slices. The window runs within each slice, and state
is carried between slices in a summary of one row per slice. Sampling only determines the slice
boundaries; results are exact regardless of where they fall.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from civicdesk.operators.skew import fits_broadcast
from civicdesk.session import get_shuffle_partitions
from civicdesk.sources.scratch import materialize

SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 32

_SLICE = "_slice"


class WindowMeasure(NamedTuple):
    """A window function in four steps: evaluate within a slice, summarize it, evaluate across summaries, combine."""

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _offset_measure(
    value: Column, offset_fn: Callable, boundary_agg: Callable
) -> WindowMeasure:
    # Wrap in a struct to distinguish an adjacent row with a null value from no adjacent row in the slice.
    wrapped = struct(value.alias("value"))
    return WindowMeasure(
        inside=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        across=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


def lag_value(value: Column) -> WindowMeasure:
    """Build a measure for ``value`` in the group's previous row; null for the first row."""
    return _offset_measure(value, lag, max_by)


def lead_value(value: Column) -> WindowMeasure:
    """Build a measure for ``value`` in the group's next row; null for the last row."""
    return _offset_measure(value, lead, min_by)


def _sum_measure(amount: Column, frame_end: int) -> WindowMeasure:
    def sum_over_frame(column: Column | str, window: WindowSpec) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return WindowMeasure(
        inside=lambda window: sum_over_frame(amount, window),
        summary=lambda sort_key: F.sum(amount),
        across=lambda summary, window: sum_over_frame(summary, window) - col(summary),
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def running_sum(amount: Column) -> WindowMeasure:
    """Build a measure that sums a non-null integer through the current row. Summing 1 gives the row number."""
    return _sum_measure(amount, Window.currentRow)


def group_sum(amount: Column) -> WindowMeasure:
    """Build a measure that sums a non-null integer over the whole group."""
    return _sum_measure(amount, Window.unboundedFollowing)


class OrderedGroups:
    """Rows grouped by ``keys`` (empty for a global order) and sorted ascending by ``order``, which must have no ties.

    ``rows`` is scanned several times, so pass a stored or materialized DataFrame.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.rows = rows
        self.keys = list(keys)
        self.order = list(order)
        self._slice = self._find_slices()

    def annotate(
        self, rows: DataFrame | None = None, /, **measures: WindowMeasure
    ) -> DataFrame:
        """Add one column per measure to ``self.rows``, or to a filtered subset passed as ``rows``."""
        rows = self.rows if rows is None else rows
        if self._slice is None:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return rows.withColumns(
                {
                    name: m.combine(m.inside(window), lit(None))
                    for name, m in measures.items()
                }
            )

        sliced_df = rows.withColumn(_SLICE, self._slice)
        slice_id = struct(*self.keys, _SLICE)
        slice_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        # At most two rows per boundary, and the boundary count scales with the task count, not the data size.
        carry_df = materialize(
            sliced_df.filter(col(_SLICE).isNotNull())
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    m.summary(struct(*self.order)).alias(name)
                    for name, m in measures.items()
                )
            )
            .select(
                slice_id.alias("_slice_id"),
                struct(
                    *(
                        m.across(name, summary_window).alias(name)
                        for name, m in measures.items()
                    )
                ).alias("_carried"),
            )
        )
        return (
            sliced_df.withColumns(
                {name: m.inside(slice_window) for name, m in measures.items()}
            )
            .join(
                broadcast(carry_df) if fits_broadcast(carry_df) else carry_df,
                slice_id == col("_slice_id"),
                "left",
            )
            .withColumns(
                {
                    name: m.combine(col(name), col(f"_carried.{name}"))
                    for name, m in measures.items()
                }
            )
            .drop(_SLICE, "_slice_id", "_carried")
        )

    def _find_slices(self) -> Column | None:
        """Return each row's slice index (null outside large groups), or ``None`` if no group is large."""
        group_hash = xxhash64(lit(0), *self.keys)
        sort_key = struct(group_hash.alias("_group"), *self.order)
        sample_size = (
            get_shuffle_partitions(self.rows.sparkSession)
            * SLICES_PER_TASK
            * SAMPLES_PER_SLICE
        )
        fraction = min(1.0, sample_size / max(self.rows.count(), 1))
        bounds_df = (
            self.rows.select(sort_key.alias("cut"))
            .sample(fraction, seed=0)
            .withColumn(
                "nth", expr("row_number() over (partition by cut._group order by cut)")
            )
            .filter(col("nth") % SAMPLES_PER_SLICE == 0)
        )
        json_agg = to_json(
            sort_array(collect_list("cut")),
            {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
        )
        n_bounds, large_groups, bounds_json = bounds_df.agg(
            count("*"), collect_set("cut._group"), json_agg
        ).first()
        if not n_bounds:
            return None

        sorted_bounds = from_json(
            lit(bounds_json), ArrayType(bounds_df.schema["cut"].dataType)
        )
        binary_search_steps = lit(
            [1 << bit for bit in reversed(range(n_bounds.bit_length()))]
        )
        slice_index = aggregate(
            binary_search_steps,
            lit(0),
            lambda acc, step: when(
                get(sorted_bounds, acc + step - 1) <= sort_key, acc + step
            ).otherwise(acc),
        )
        return when(group_hash.isin(large_groups), slice_index)
