"""Data skew helpers that keep tasks balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from civicdesk.session import get_shuffle_partitions
from civicdesk.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_HOT_KEYS = 10_000


def compute_salt(rows: DataFrame, *salt_columns: Column | str) -> Column:
    """Compute a deterministic salt that spreads a hot key across all shuffle partitions."""
    return pmod(
        xxhash64(*salt_columns), lit(4 * get_shuffle_partitions(rows.sparkSession))
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_columns: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size, salting the join key with a hash of ``salt_columns``.

    A lookup row is replicated only for the salts that occur with its key, so rare keys cost nothing extra.
    Both sides grow with the data, so sort-merge hints prevent a broadcast based on a size estimate.
    """
    salted_df = rows.withColumn("_salt", compute_salt(rows, *salt_columns))
    replicated_df = (
        salted_df.select(*key, "_salt")
        .distinct()
        .join(lookup_df.hint("merge"), list(key))
    )
    return salted_df.join(replicated_df.hint("merge"), [*key, "_salt"], how).drop(
        "_salt"
    )


def json_bytes() -> Column:
    """Return an aggregate expression for the total size in bytes of all rows serialized as JSON."""
    return expr("coalesce(sum(octet_length(to_json(struct(*)))), 0)")


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether materialized ``rows`` are small enough to broadcast."""
    return rows.agg(json_bytes()).first()[0] <= MAX_BROADCAST_BYTES


def prepare_join_keys(keys_df: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Broadcast the materialized ``keys_df`` if it fits; otherwise deduplicate it and hint a sort-merge join.

    Pass ``n_bytes`` if another aggregation has already computed its ``json_bytes``.
    """
    can_broadcast = (
        fits_broadcast(keys_df) if n_bytes is None else n_bytes <= MAX_BROADCAST_BYTES
    )
    return broadcast(keys_df) if can_broadcast else keys_df.distinct().hint("merge")


def lookup_join(rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left-join ``rows`` to ``lookup_df``, using a broadcast join if it fits and a salted join otherwise."""
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(key), "left")
    return salted_join(rows, lookup_df, key, rows.columns, "left")


def build_key_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a transformation that semi-joins its input to ``keys_df``, avoiding a shuffle if the keys can be broadcast."""
    hinted_keys_df = prepare_join_keys(materialize(keys_df.distinct()))
    return lambda rows: rows.join(hinted_keys_df, keys_df.columns, "left_semi").select(
        *rows.columns
    )


def split_hot_keys(
    rows: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``rows`` into regular-key rows and hot-key rows. A hot key has more than ``max_rows`` rows.

    Only the ``MAX_HOT_KEYS`` largest count as hot, and they are identified by hash, which bounds the broadcast size.
    A key whose hash collides with a hot key is also treated as hot; all rows of a key are always in the same output.
    """
    counts_df = (
        rows.groupBy(F.hash(key).alias("_hot")).count().filter(col("count") > max_rows)
    )
    hot_keys_df = broadcast(
        materialize(counts_df.orderBy(desc("count")).limit(MAX_HOT_KEYS).select("_hot"))
    )
    is_hot = F.hash(key) == col("_hot")
    return rows.join(hot_keys_df, is_hot, "left_anti"), rows.join(
        hot_keys_df, is_hot, "left_semi"
    )


def ensure_min_parallelism(rows: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a batch input with fewer partitions than cores before costly parsing. Other inputs are not shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() >= cores:
        return rows
    return rows.repartition(cores, unique_column)


def estimate_task_count(rows: DataFrame, rows_per_task: int) -> int:
    """Estimate a task count for stored ``rows`` that fan out after a shuffle, as Spark sizes partitions only by bytes."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        rows.count() // rows_per_task + 1,
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive ``select`` expression so the optimizer does not inline it into each filter that uses it."""
    return explode(array(value))
