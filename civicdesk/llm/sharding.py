"""Range-partition records into shards of roughly equal size using sampled splitters.

Keys are sampled in proportion to record size, and the sample's quantiles split the key space into ranges.
Exact range sizes are then computed. Any range that is too large for a task, or that overflows its shard,
is resampled and split again. A shard consists of consecutive whole ranges, so many tasks build it in parallel
and the records are shuffled only once. Planning reads only keys and sizes.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    count,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType, StringType

from civicdesk.llm.frames import seeded_uniform, unique_column_name
from civicdesk.sources.scratch import materialize

MAX_RANGE_BYTES = 256 << 20
_SAMPLES_PER_SUBRANGE = 16
_MIN_PIECES, _MAX_PIECES = 16, 1024
_MAX_TIED_SHARE = 0.05


@dataclass(frozen=True)
class KeyRange:
    """Statistics for one key range. ``start`` is the cumulative size of all preceding records."""

    number: int
    start: int
    size: int
    n_rows: int
    one_key: bool


def _range_id(key: Column, splitters: Sequence[str], key_type: DataType) -> Column:
    """Return ``2 * i`` for a key strictly between splitters ``i - 1`` and ``i``, or ``2 * i + 1`` for splitter ``i``.

    Each splitter gets its own range so that a hot key is isolated as soon as it is sampled.
    """
    bounds = from_json(lit(f"[{','.join(splitters)}]"), ArrayType(key_type))
    steps = array(
        *(lit(1 << bit) for bit in range(len(splitters).bit_length(), -1, -1))
    )

    def advance_binary_search(position: Column, step: Column) -> Column:
        can_advance = (position + step <= len(splitters)) & (
            get(bounds, position + step - 1) < key
        )
        return when(can_advance, position + step).otherwise(position)

    return aggregate(
        steps,
        lit(0),
        advance_binary_search,
        lambda i: 2 * i + get(bounds, i).eqNullSafe(key).cast("int"),
    )


def _lookup_by_range(values: dict[int, int], range_id: Column) -> Column:
    """Look up ``range_id`` in ``values``, returning null for missing ranges."""
    lookup_table = [values.get(i) for i in range(max(values, default=0) + 1)]
    return get(from_json(lit(json.dumps(lookup_table)), "array<long>"), range_id)


def _collect_range_stats(ranged_df: DataFrame) -> list[KeyRange]:
    """Collect stats for non-empty ranges in key order. There are only a few per shard and per task's worth of data."""
    totals_df = ranged_df.groupBy("range").agg(
        F.sum("size"), F.sum("n_rows"), count("*") == 1
    )
    rows = sorted(totals_df.collect())
    starts = accumulate((row[1] for row in rows), initial=0)
    return [
        KeyRange(range_id, start, *stats)
        for (range_id, *stats), start in zip(rows, starts, strict=False)
    ]


def _refine_splitters(
    ranged_df: DataFrame, subrange_sizes: dict[int, int], seed: int
) -> list[str]:
    """Return the existing splitters plus new ones that subdivide ranges to about ``subrange_sizes``, as JSON."""
    subrange_size = _lookup_by_range(subrange_sizes, col("range"))
    stride = col("piece") / _SAMPLES_PER_SUBRANGE
    # Sample each key with probability size / stride and weight it by max(size, stride).
    sample_df = (
        ranged_df.withColumn("piece", subrange_size)
        .filter(seeded_uniform(seed, "key") * stride < col("size"))
        .withColumn("weight", greatest("size", stride))
    )
    cumulative_weight = F.sum("weight").over(Window.partitionBy("range").orderBy("key"))
    crosses_quantile = ceil(cumulative_weight / col("piece")) > ceil(
        (cumulative_weight - col("weight")) / col("piece")
    )
    quantiles_df = (
        sample_df.withColumn("chosen", crosses_quantile).filter("chosen").select("key")
    )
    splitters_df = quantiles_df.union(
        ranged_df.filter("range % 2 = 1").select("key")
    ).distinct()
    return splitters_df.agg(
        transform(sort_array(collect_list("key")), lambda key: to_json(key))
    ).first()[0]


def _plan_ranges(
    key_sizes_df: DataFrame, n_shards: int, tolerance: float, max_range_bytes: int
) -> tuple[list[str], list[KeyRange]]:
    """Return splitters and ranges for ``key, size`` rows, refined until only single-key ranges can be oversized."""
    # Aggregate by key first; otherwise records sharing a key would all be sampled or all be skipped.
    key_sizes_df = materialize(
        key_sizes_df.groupBy("key").agg(
            F.sum("size").alias("size"), count("*").alias("n_rows")
        )
    )
    splitters, depth = [], 0
    while True:
        ranged_df = key_sizes_df.withColumn(
            "range",
            _range_id(col("key"), splitters, key_sizes_df.schema["key"].dataType),
        )
        ranges = _collect_range_stats(ranged_df)
        shard_size = sum(key_range.size for key_range in ranges) / n_shards
        subrange_sizes = {}
        for key_range in ranges:
            spans_shards = (
                key_range.start // shard_size
                < (key_range.start + key_range.size - 1) // shard_size
            )
            if not key_range.one_key and (
                key_range.size > max_range_bytes
                or spans_shards
                and key_range.size > tolerance * shard_size
            ):
                n_subranges = max(
                    _MIN_PIECES * math.ceil(key_range.size / shard_size),
                    2 * key_range.size / max_range_bytes,
                )
                subrange_sizes[key_range.number] = math.ceil(
                    key_range.size / min(n_subranges, _MAX_PIECES)
                )
        if not subrange_sizes:
            return splitters, ranges
        splitters = _refine_splitters(ranged_df, subrange_sizes, depth)
        depth = depth + 1


def assign_shards(
    records: DataFrame,
    key: Column,
    size: Column,
    n_shards: int,
    tolerance: float = 0.01,
    max_range_bytes: int = MAX_RANGE_BYTES,
) -> DataFrame:
    """Assign each record a zero-based ``shard`` and a consecutive ``slot`` within it, both ordered by ``key``.

    ``key`` must be an integer or a string; use a hash of the id for a shuffled order. A shard's total ``size``
    deviates from the mean by at most ``tolerance`` times the mean, or by the largest record or same-key group if
    that is greater. With fewer records than shards, some shards are empty. An empty input returns no rows.

    Null keys sort first, and sizes that are null or below 1 count as 1. Rows with equal keys, including duplicates,
    each get a slot. They stay in one shard unless some key exceeds 5% of a shard or ``max_range_bytes``, in which
    case a materialized row id is used as a tiebreaker. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    if not isinstance(
        records.select(key).schema[0].dataType, IntegralType | StringType
    ):
        raise TypeError("the key must be an integer or a string")
    tiebreaker_column = unique_column_name(records, "serial")
    range_column = unique_column_name(records, "range")
    size = greatest(size.cast("long"), lit(1))
    key = struct(key.alias("value"), col(tiebreaker_column).alias("serial"))

    def build_range_plan(keyed_df: DataFrame) -> tuple[list[str], list[KeyRange]]:
        return _plan_ranges(
            keyed_df.select(key.alias("key"), size.alias("size")),
            n_shards,
            tolerance,
            max_range_bytes,
        )

    keyed_df = records.withColumn(tiebreaker_column, lit(0))
    splitters, ranges = build_range_plan(keyed_df)
    total_size = sum(key_range.size for key_range in ranges)
    max_duplicate_key_size = max(
        (
            key_range.size
            for key_range in ranges
            if key_range.one_key and key_range.n_rows > 1
        ),
        default=0,
    )
    if max_duplicate_key_size > min(
        _MAX_TIED_SHARE * total_size / n_shards, max_range_bytes
    ):
        keyed_df = materialize(
            records.withColumn(tiebreaker_column, monotonically_increasing_id())
        )
        splitters, ranges = build_range_plan(keyed_df)

    shard_by_range = {}
    slot_offsets = {}
    shard_row_counts = Counter()
    for key_range in ranges:
        shard = shard_by_range[key_range.number] = (
            (2 * key_range.start + key_range.size) * n_shards // (2 * total_size)
        )
        slot_offsets[key_range.number] = shard_row_counts[shard]
        shard_row_counts[shard] += key_range.n_rows
    ranged_df = keyed_df.withColumn(
        range_column, _range_id(key, splitters, keyed_df.select(key).schema[0].dataType)
    )
    index_in_range = (
        row_number().over(Window.partitionBy(range_column).orderBy(key, size)) - 1
    )
    shard_columns = {
        "shard": _lookup_by_range(shard_by_range, col(range_column)).cast("int"),
        "slot": _lookup_by_range(slot_offsets, col(range_column)) + index_in_range,
    }
    return ranged_df.withColumns(shard_columns).drop(tiebreaker_column, range_column)


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by slot, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )
