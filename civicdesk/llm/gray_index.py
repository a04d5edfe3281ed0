"""Hamming-distance search over 64-bit codes using a Gray-order hierarchical index.

Codes that are close in Gray order share most of their leading bits. The index (Tang et al., 2015) groups
neighbours in that order and stores each group's common bits in its parent node, level by level. A search
accumulates the Hamming distance node by node and prunes a subtree as soon as it exceeds the threshold.

Spark sorts the codes and splits them into pages, so no task holds more than two pages of codes regardless of
skew. To avoid comparing pages across the whole cluster, the codes are indexed under ``distance + 1``
rotations, each with a different block of bits as its prefix. Codes within the threshold match on at least one
full block, so each rotation only needs to compare codes with the same prefix. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    shiftrightunsigned,
)

from civicdesk.operators.components import merge_roots
from civicdesk.sources.scratch import materialize

PAGE_SIZE = 10_000
_FANOUT = 4
_MAX_FRONTIER = 1 << 16
_ALL_BITS = np.uint64(2**64 - 1)


class BitPatterns(NamedTuple):
    """Masked bit patterns: only the positions set in ``masks`` are significant in ``bits``."""

    bits: np.ndarray
    masks: np.ndarray

    @classmethod
    def of_codes(cls, codes: np.ndarray) -> BitPatterns:
        """Create patterns in which every bit is significant."""
        return cls(codes.view(np.uint64), np.full(len(codes), _ALL_BITS))


def build_index(entries: BitPatterns) -> list[BitPatterns]:
    """Build the index levels over Gray-ordered ``entries``, root first. Nodes omit bits stored by their ancestors."""
    levels = []
    while len(entries.bits) > 1:
        group_starts = np.arange(0, len(entries.bits), _FANOUT)
        common_ones = np.bitwise_and.reduceat(
            entries.bits & entries.masks, group_starts
        )
        common_mask = common_ones | np.bitwise_and.reduceat(
            ~entries.bits & entries.masks, group_starts
        )
        levels.append(
            BitPatterns(
                entries.bits,
                entries.masks & ~np.repeat(common_mask, _FANOUT)[: len(entries.bits)],
            )
        )
        entries = BitPatterns(common_ones, common_mask)
    return [entries, *reversed(levels)]


def search(
    index: list[BitPatterns],
    queries: BitPatterns,
    max_distance: int,
    exact_match_mask: int = 0,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (query, entry) pairs that differ in at most ``max_distance`` bits, none in ``exact_match_mask``."""
    n_queries = len(queries.bits)
    stack = [
        (
            0,
            np.arange(n_queries),
            np.zeros(n_queries, np.int64),
            np.zeros(n_queries, np.uint8),
        )
    ]
    while stack:
        depth, query, node, distance = stack.pop()
        level = index[depth]
        diff_bits = (
            (queries.bits[query] ^ level.bits[node])
            & queries.masks[query]
            & level.masks[node]
        )
        distance = distance + np.bitwise_count(diff_bits)
        matches = np.flatnonzero(
            (distance <= max_distance) & (diff_bits & np.uint64(exact_match_mask) == 0)
        )
        if depth + 1 == len(index):
            yield query[matches], node[matches]
            continue
        for start in range(0, len(matches), _MAX_FRONTIER):
            parents = matches[start : start + _MAX_FRONTIER]
            children = (node[parents, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            in_bounds = children < len(index[depth + 1].bits)
            parents = np.repeat(parents, _FANOUT)[in_bounds]
            stack.append(
                (depth + 1, query[parents], children[in_bounds], distance[parents])
            )


def gray_rank(code: Column) -> Column:
    """Return the code's rank in the reflected Gray sequence. The sequence is cyclic, so signed ordering also works."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code


def _rotate_left(code: str, bits: str) -> Column:
    # Shift counts wrap around at 64.
    return expr(f"shiftleft({code}, {bits}) | shiftrightunsigned({code}, -({bits}))")


def _build_pages(codes: DataFrame, rotations: list[int], page_size: int) -> DataFrame:
    """Return Gray-ordered pages and their common bit patterns as ``rotation, first, last, bits, mask, codes``."""

    def split_into_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.flatnonzero(np.diff(batch["rotation"].to_numpy())) + 1
            for start, stop in pairwise(
                sorted(
                    {*range(0, len(batch), page_size), *boundaries.tolist(), len(batch)}
                )
            ):
                page = batch["code"][start:stop]
                root = build_index(BitPatterns.of_codes(page.to_numpy()))[0]
                yield pa.record_batch(
                    {
                        "rotation": batch["rotation"][start : start + 1],
                        "first": page[:1],
                        "last": page[-1:],
                        "bits": root.bits.view(np.int64),
                        "mask": root.masks.view(np.int64),
                        "codes": pa.ListArray.from_arrays([0, len(page)], page),
                    }
                )

    return (
        codes.withColumn("rotation", explode(lit(rotations)))
        .withColumn("code", _rotate_left("code", "rotation"))
        .withColumn("rank", gray_rank(col("code")))
        .repartitionByRange("rotation", "rank")
        .sortWithinPartitions("rotation", "rank")
        .select("rotation", "code")
        .mapInArrow(
            split_into_pages,
            "rotation int, first long, last long, bits long, mask long, codes array<long>",
        )
    )


def _find_candidate_page_pairs(
    pages: DataFrame, block_bits: int, max_distance: int
) -> DataFrame:
    """Return ``rotation, first, other`` for page pairs that share a prefix block and that the index cannot prune."""

    def pair_pages(headers: pa.Table) -> pa.Table:
        headers = headers.sort_by("rank")
        patterns = BitPatterns(
            *(headers[name].to_numpy().view(np.uint64) for name in ("bits", "mask"))
        )
        matches = search(build_index(patterns), patterns, max_distance)
        left, right = np.concatenate(
            [np.stack([a[a < b], b[a < b]]) for a, b in matches], axis=1
        )
        return (
            headers.select(["rotation", "first"])
            .take(left)
            .append_column("other", headers["first"].take(right))
        )

    prefixes = array_distinct(
        array(
            *(shiftrightunsigned(bound, 64 - block_bits) for bound in ("first", "last"))
        )
    )
    headers = (
        pages.drop("codes")
        .withColumn("rank", gray_rank(col("first")))
        .withColumn("block", explode(prefixes))
    )
    return headers.groupBy("rotation", "block").applyInArrow(
        pair_pages, "rotation int, first long, other long"
    )


def find_spanning_edges(
    codes: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges ``a, b`` that span the connected components of distinct ``code`` values within ``max_distance``.

    Each task reduces its matching pairs to a spanning forest, so a dense cluster produces one edge per code.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    block_bits = 64 // (max_distance + 1)
    prefix_mask = (2**block_bits - 1) << (64 - block_bits)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, page, other_page in zip(
                batch["rotation"], batch["codes"], batch["other_codes"], strict=True
            ):
                entries = page.values.to_numpy()
                queries = (
                    other_page.values.to_numpy() if other_page.is_valid else entries
                )
                nodes = (
                    np.concatenate([entries, queries])
                    if other_page.is_valid
                    else entries
                )
                index = build_index(BitPatterns.of_codes(entries))
                roots = np.arange(len(nodes))
                for query, entry in search(
                    index, BitPatterns.of_codes(queries), max_distance, prefix_mask
                ):
                    roots = merge_roots(roots, query + len(nodes) - len(queries), entry)
                non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
                rotations = pa.repeat(rotation, len(non_roots))
                yield pa.record_batch(
                    {
                        "rotation": rotations,
                        "a": nodes[non_roots],
                        "b": nodes[roots[non_roots]],
                    }
                )

    pages = materialize(
        _build_pages(
            codes.select("code"),
            [block_bits * i for i in range(max_distance + 1)],
            page_size,
        )
    )
    page_codes = pages.select("rotation", "first", "codes")
    page_pairs = (
        _find_candidate_page_pairs(pages, block_bits, max_distance)
        .join(page_codes.hint("merge"), ["rotation", "first"])
        .join(
            page_codes.toDF("rotation", "other", "other_codes").hint("merge"),
            ["rotation", "other"],
        )
    )
    edges = page_codes.unionByName(page_pairs, allowMissingColumns=True).mapInArrow(
        find_edges, "rotation int, a long, b long"
    )
    return edges.select(
        _rotate_left("a", "-rotation").alias("a"),
        _rotate_left("b", "-rotation").alias("b"),
    )
