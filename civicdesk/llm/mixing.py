"""Weighted source mixing for documents that may belong to multiple sources.

Spark sums token counts per membership pattern, that is, per set of sources. A minimum-cost flow allocates
those tokens to the source quotas. The cost increases with every quarter epoch, so no pattern is repeated
while a less-sampled one could replace it. Each pattern's documents are then ordered by a seeded random
draw, repeated each epoch, and the sources are assigned consecutive intervals of that order. Only the interval
boundaries are computed, so the documents themselves are sampled without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from civicdesk.llm.frames import seeded_uniform, unique_column_name
from civicdesk.session import create_literal_df
from civicdesk.sources.scratch import materialize

Source = str | None
Pattern = tuple[Source, ...]

MAX_PATTERNS = 100_000
COST_STEPS_PER_EPOCH = 4


@dataclass(frozen=True)
class Mix:
    """A sampling plan. ``credits`` names the column of ``rows`` that lists the source each copy is attributed to."""

    source_sizes: dict[Source, int]
    targets: dict[Source, float]
    rows: DataFrame
    credits: str

    def copies(self) -> DataFrame:
        """Return one row per sampled copy of each document, with the original columns."""
        # Exploding a bare column makes Spark infer a filter on it, which would recompute every document's size.
        placeholders = array_repeat(lit(0), F.size(self.credits))
        return self.rows.withColumn(self.credits, explode(placeholders)).drop(
            self.credits
        )


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, float], budget: float
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, capping each source and redistributing the excess to the others."""
    targets = dict.fromkeys(caps, 0.0)
    active_sources = sorted(
        (s for s in caps if weights.get(s, 0) > 0), key=lambda s: caps[s] / weights[s]
    )
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in active_sources:
        targets[source] = float(
            min(caps[source], budget * weights[source] / remaining_weight)
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def allocate_tokens(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: float
) -> dict[Source, Counter[Pattern]]:
    """Allocate tokens from patterns to sources, filling as much of the quotas as possible at minimum cost.

    Uses the successive shortest path algorithm. Only the arcs into the patterns have a cost, so the
    shortest path is any path from the cheapest step with residual capacity.
    """
    flows: dict[Source, Counter[Pattern]] = {source: Counter() for source in quotas}
    deficits = dict(quotas)
    allocated = Counter()
    saturated = set()

    def augment(start: Pattern, available: int) -> int:
        """Push tokens along an augmenting path to a source below quota, rerouting other patterns' flow if needed."""
        predecessors = {
            source: (start, None) for source in start if source not in saturated
        }
        queue = deque(predecessors)
        while queue and not deficits[queue[0]]:
            source = queue.popleft()
            for pattern in flows[source]:
                for neighbour in pattern:
                    if neighbour not in predecessors and neighbour not in saturated:
                        predecessors[neighbour] = (pattern, source)
                        queue.append(neighbour)
        if not queue:
            saturated.update(predecessors)
            return 0
        path, source = [], queue[0]
        while source not in start:
            pattern, previous = predecessors[source]
            path.append((pattern, previous, source))
            source = previous
        amount = min(
            available,
            deficits[queue[0]],
            *(flows[from_source][pattern] for pattern, from_source, _ in path),
        )
        deficits[queue[0]] -= amount
        flows[source][start] += amount
        for pattern, from_source, to_source in path:
            flows[to_source][pattern] += amount
            flows[from_source][pattern] -= amount
            if not flows[from_source][pattern]:
                del flows[from_source][pattern]
        return amount

    for step in range(1, math.ceil(max_epochs * COST_STEPS_PER_EPOCH) + 1):
        for pattern, size in sizes.items():
            capacity = math.floor(size * min(step / COST_STEPS_PER_EPOCH, max_epochs))
            while allocated[pattern] < capacity and (
                pushed := augment(pattern, capacity - allocated[pattern])
            ):
                allocated[pattern] += pushed
    return flows


def _pattern_sizes(members: DataFrame, max_patterns: int) -> dict[Pattern, int]:
    rows = (
        members.groupBy("pattern").agg(F.sum("size")).limit(max_patterns + 1).collect()
    )
    if len(rows) > max_patterns:
        raise ValueError(
            f"over {max_patterns} combinations of sources: name coarser sources or raise max_patterns"
        )
    return {
        tuple(pattern): size
        for pattern, size in sorted(
            rows, key=lambda row: list(map(_source_sort_key, row[0]))
        )
    }


def _build_sampling_intervals(
    members: DataFrame,
    sizes: Mapping[Pattern, int],
    flows: Mapping[Source, Counter[Pattern]],
) -> DataFrame:
    """Return each pattern with an ordered array of the epoch and draw cutoff at which each source's interval ends."""
    allocated, bounds = defaultdict(int), []
    for source, by_pattern in flows.items():
        for pattern, tokens in by_pattern.items():
            allocated[pattern] += tokens
            bounds.append(
                (
                    len(bounds),
                    pattern,
                    source,
                    *divmod(allocated[pattern], sizes[pattern]),
                )
            )
    bounds = create_literal_df(
        members.sparkSession,
        bounds,
        "turn int, pattern array<string>, source string, epoch int, at long",
    )

    # Use about sqrt(n) buckets, so that neither window below has more than about sqrt(n) rows per partition.
    n_buckets = 1 << math.isqrt(members.count()).bit_length()
    members = members.filter("size > 0").withColumn(
        "bucket", floor(col("draw") * n_buckets)
    )
    buckets = members.groupBy("pattern", "bucket").agg(F.sum("size").alias("size"))
    bucket_offset = F.sum("size").over(
        Window.partitionBy("pattern").orderBy("bucket")
    ) - col("size")
    boundary_buckets = buckets.withColumn("before", bucket_offset).join(
        broadcast(bounds), "pattern"
    )
    boundary_buckets = boundary_buckets.filter(
        "before <= at and at < before + size"
    ).drop("size")

    # Each boundary lies in one bucket. Cut off before its first document whose midpoint is at or past the boundary.
    candidates = members.join(broadcast(boundary_buckets), ["pattern", "bucket"])
    candidates = candidates.groupBy(*boundary_buckets.columns, "draw").agg(
        F.sum("size").alias("size")
    )
    midpoint = (
        col("before")
        + F.sum("size").over(Window.partitionBy("turn").orderBy("draw"))
        - col("size") / 2
    )
    cutoff = when(midpoint >= col("at"), col("draw")).otherwise(
        (col("bucket") + 1) / n_buckets
    )
    cutoffs = (
        candidates.withColumn("cut", cutoff)
        .groupBy("pattern", "turn", "source", "epoch")
        .agg(F.min("cut").alias("cut"))
    )
    return cutoffs.groupBy("pattern").agg(
        sort_array(collect_list(struct("turn", "source", "epoch", "cut")))
    )


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]],
    budget_share: float = 1.0,
    max_epochs: int = 2,
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
    max_patterns: int = MAX_PATTERNS,
) -> Mix:
    """Sample whole documents to reach ``budget_share`` of all tokens, allocated across sources by weight.

    ``sources`` is a document's array of source names and ``size`` is its token count. ``weights`` may be a
    function of the observed sources, sorted by code point with null last. No document is sampled more than
    ``max_epochs`` times; each target is capped at that multiple of its source's size, and the excess is
    redistributed. Each copy is attributed to one source. A source deviates from its target by at most one
    document per pattern, unless the combined targets of overlapping sources exceed their capacity.

    A row's random draw depends only on ``seed`` and its ``identity`` columns, so reruns are deterministic. Rows
    with the same identity, including duplicates, are all counted but are sampled as one document, the same number
    of times. If ids may be null or non-unique, include the text column in ``identity``.

    A null name is treated as a separate source. A document is never sampled if its size is null or less than 1,
    if its source array is null or empty, or if none of its sources has a positive weight. Empty input returns an
    empty mix, and input columns are preserved. Only the flow is solved on the driver, using one row per pattern;
    exceeding ``max_patterns`` raises ``ValueError``.
    """
    pattern = array_sort(
        array_distinct(coalesce(sources.cast("array<string>"), array()))
    )
    size = greatest(size.cast("long"), lit(0))
    draw = seeded_uniform(seed, *identity)
    members = materialize(
        docs.select(pattern.alias("pattern"), size.alias("size"), draw.alias("draw"))
    )
    sizes = _pattern_sizes(members, max_patterns)
    source_sizes = Counter()
    for names, tokens in sizes.items():
        source_sizes.update(dict.fromkeys(names, tokens))
    names = sorted(source_sizes, key=_source_sort_key)
    caps = {name: max_epochs * source_sizes[name] for name in names}
    targets = capped_targets(
        weights(names) if callable(weights) else weights,
        caps,
        budget_share * sum(sizes.values()),
    )
    flows = allocate_tokens(
        sizes, {name: round(target) for name, target in targets.items()}, max_epochs
    )

    pattern_column = unique_column_name(docs, "pattern")
    credits_column = unique_column_name(docs, "credits")

    def count_copies_before(bound: Column) -> Column:
        return coalesce(bound["epoch"] + (draw < bound["cut"]).cast("int"), lit(0))

    def repeat_source(bound: Column, i: Column) -> Column:
        return array_repeat(
            bound["source"],
            count_copies_before(bound)
            - count_copies_before(get(credits_column, i - 1)),
        )

    plan = materialize(_build_sampling_intervals(members, sizes, flows)).toDF(
        pattern_column, credits_column
    )
    copy_sources = coalesce(
        when(size > 0, flatten(transform(credits_column, repeat_source))), array()
    )
    rows = (
        docs.join(broadcast(plan), pattern == col(pattern_column), "left")
        .withColumn(credits_column, copy_sources)
        .drop(pattern_column)
    )
    return Mix(dict(source_sizes), targets, rows, credits_column)
