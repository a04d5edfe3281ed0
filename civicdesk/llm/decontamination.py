"""Benchmark decontamination using spaced seeds (Ma, Tromp and Li, 2002), which tolerate word substitutions.

A mask such as ``11001111`` hashes the words at its ones and ignores those at its zeros. The benchmark's seed
hashes are broadcast in size-bounded blocks and joined map-side to each text's hashes. Each hit is then
verified by comparing the surrounding words. Before any data is read, the masks are validated to guarantee a hit
for every overlap that the rule accepts, and frequent seeds are never dropped. Items too short for the masks
are matched exactly, or split into more segments than the number of substitutions allowed.

Words are lowercased runs of letters and digits in any script; each Chinese or Japanese character is one word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from civicdesk.llm.frames import (
    filter_by_ids,
    materialize_with_join_hint,
    row_key,
    unique_column_name,
    text_or_empty,
)
from civicdesk.llm.tokens import (
    Tokens,
    byte_table,
    map_texts,
    combine_hashes,
    batch_by_cost,
    expand_counts,
    tokenize,
)
from civicdesk.sources.scratch import materialize

MAX_BLOCK_BYTES = 16 << 20
_BYTE_CLASSES = byte_table({rb"[a-z0-9\x80-\xff]": 1})
_HITS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words of an item with at most ``max_substitutions`` replaced.

    A shorter item, down to a single word, must match over its full length. Its substitution limit is scaled
    proportionally and rounded down, or is the number the masks are guaranteed to tolerate, whichever is greater.
    """

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("11001111", "11101011")

    def __post_init__(self):
        if self._caught(self.window) < self.max_substitutions:
            raise ValueError(
                f"these masks can miss {self.max_substitutions} substitutions in {self.window} words"
            )

    def tolerance(self, n_words: int) -> int:
        """Return the number of substitutions allowed in ``n_words`` words (at most one window)."""
        return max(
            self._caught(n_words), n_words * self.max_substitutions // self.window
        )

    def pieces(self, n_words: int) -> list[range]:
        """Split a short item so every overlap matches one segment exactly; return [] if the masks suffice."""
        n_segments = self.tolerance(n_words) + 1
        size = n_words // n_segments
        masks_suffice = self._caught(n_words) == n_segments - 1
        return (
            []
            if masks_suffice
            else [range(n * size, (n + 1) * size) for n in range(n_segments)]
        )

    def _caught(self, n_words: int) -> int:
        """Return the maximum number of substitutions that always leaves a seed intact, or -1 if no mask fits."""
        seeds = [
            {start + i for i, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(n_words - len(mask) + 1)
        ]
        for n in range(self.max_substitutions + 1):
            if not all(
                any(seed.isdisjoint(offsets) for seed in seeds)
                for offsets in combinations(range(n_words), n)
            ):
                return n - 1
        return self.max_substitutions


DEFAULT_RULE = OverlapRule()


class SeedIndex(NamedTuple):
    """Index of one benchmark block: concatenated word hashes, and sorted seed hashes with their word offsets."""

    item_ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    occupied: np.ndarray
    tolerances: np.ndarray
    masks: tuple[str, ...]


def _tokenize_words(texts: pa.Array) -> Tokens:
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return tokenize(
        pc.replace_substring_regex(
            texts, r"([\p{Han}\p{Hiragana}\p{Katakana}])", r" \1 "
        ),
        _BYTE_CLASSES,
    )


def _seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed hash at each word offset. Seeds that cross a text boundary fail verification later."""
    hashes = np.zeros(max(len(words) - len(mask) + 1, 0), np.uint64)
    for i, factor in enumerate(combine_hashes(np.arange(len(mask)), int(mask, 2)) | 1):
        if mask[i] == "1":
            hashes += words[i : i + len(hashes)] * factor
    return hashes


def _hash_slots(seeds: np.ndarray, n_slots: int) -> np.ndarray:
    return (seeds >> 64 - (n_slots - 1).bit_length()).view(np.int64)


def _iter_seeds(
    words: np.ndarray, bounds: np.ndarray, rule: OverlapRule
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield each mask the items require, with its seed hashes and their word offsets."""
    for mask in rule.masks:
        hashes = _seed_hashes(words, mask)
        yield mask, hashes, np.arange(len(hashes), dtype=np.int32)
    lengths = np.diff(bounds)
    for length in np.intersect1d(lengths, np.arange(1, rule.window)).tolist():
        for segment in rule.pieces(length):
            mask = "1" * len(segment)
            offsets = bounds[:-1][lengths == length] + segment.start
            yield mask, _seed_hashes(words, mask)[offsets], offsets.astype(np.int32)


def _index(items: pa.Table, rule: OverlapRule) -> SeedIndex:
    tokens = _tokenize_words(items["text"].combine_chunks())
    words = tokens.hashes()
    masks, seeds, offsets = zip(*_iter_seeds(words, tokens.bounds, rule), strict=True)
    masks = tuple(dict.fromkeys(masks))
    seeds = np.concatenate(seeds)
    offsets = np.concatenate(offsets)
    # Bitmap prefilter: nearly every seed of a clean text hashes to an empty slot and skips the binary search.
    occupied = np.zeros(1 << max((8 * len(seeds)).bit_length(), 20), bool)
    occupied[_hash_slots(seeds, len(occupied))] = True
    order = np.argsort(seeds)
    tolerances = np.array([rule.tolerance(n) for n in range(rule.window + 1)])
    item_ids = items["item_id"].combine_chunks()
    return SeedIndex(
        item_ids,
        words,
        tokens.bounds,
        seeds[order],
        offsets[order],
        occupied,
        tolerances,
        masks,
    )


def _find_seed_hits(
    index: SeedIndex, words: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text offsets and item offsets of matching seeds, in chunks."""
    for mask in index.masks:
        seeds = _seed_hashes(words, mask)
        candidates = np.flatnonzero(
            index.occupied.take(_hash_slots(seeds, len(index.occupied)))
        )
        first_match = np.searchsorted(index.seeds, seeds[candidates])
        n_matches = (
            np.searchsorted(index.seeds, seeds[candidates], "right") - first_match
        )
        for chunk in batch_by_cost(n_matches, _HITS_PER_CHUNK):
            seed_idx, match_idx = expand_counts(n_matches[chunk])
            yield candidates[chunk][seed_idx], index.places[
                first_match[chunk][seed_idx] + match_idx
            ]


def _verify_hits(
    index: SeedIndex,
    words: np.ndarray,
    bounds: np.ndarray,
    text_pos: np.ndarray,
    item_pos: np.ndarray,
    rule: OverlapRule,
) -> Iterator[np.ndarray]:
    """Yield ``item, start, end`` for windows around hits that satisfy the rule, with mismatched ends trimmed."""
    text = np.searchsorted(bounds, text_pos, "right") - 1
    item = np.searchsorted(index.bounds, item_pos, "right") - 1
    length = np.minimum(index.bounds[item + 1] - index.bounds[item], rule.window)
    max_before = np.minimum(text_pos - bounds[text], item_pos - index.bounds[item])
    max_after = np.minimum(
        bounds[text + 1] - text_pos, index.bounds[item + 1] - item_pos
    )
    offsets = np.arange(rule.window)
    for shift in range(rule.window - min(map(len, index.masks)) + 1):
        text_words = words.take(text_pos[:, None] - shift + offsets, mode="clip")
        item_words = index.words.take(item_pos[:, None] - shift + offsets, mode="clip")
        equal = (text_words == item_words) & (offsets < length[:, None])
        in_bounds = (shift <= max_before) & (length - shift <= max_after)
        accepted = in_bounds & (length - equal.sum(axis=1) <= index.tolerances[length])
        start = text_pos[accepted] - shift
        equal = equal[accepted]
        yield np.column_stack(
            [
                item[accepted],
                start + equal.argmax(1),
                start + rule.window - equal[:, ::-1].argmax(1),
            ]
        )


def _merge_spans(spans: np.ndarray, n_words: int) -> np.ndarray:
    """Merge overlapping ``item, start, end`` spans that belong to the same item."""
    item, start, end = spans[np.lexsort((spans[:, 1], spans[:, 0]))].T
    max_end = np.maximum.accumulate(item * n_words + end)
    group_starts = np.flatnonzero(
        item * n_words + start >= np.concatenate([[0], max_end])[:-1]
    )
    return np.column_stack(
        [
            item[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )


def _find_batch_overlaps(
    texts: pa.Array, index: SeedIndex, rule: OverlapRule
) -> pa.Array:
    tokens = _tokenize_words(texts)
    words = tokens.hashes()
    spans = np.zeros((0, 3), np.int64)
    for hits in _find_seed_hits(index, words):
        spans = _merge_spans(
            np.concatenate(
                [spans, *_verify_hits(index, words, tokens.bounds, *hits, rule)]
            ),
            len(words),
        )
    item, start, end = spans[np.lexsort((spans[:, 0], spans[:, 1]))].T
    text_start = tokens.bounds[np.searchsorted(tokens.bounds, start, "right") - 1]
    fields = {
        "item_id": index.item_ids.take(item),
        "start_word": start - text_start,
        "end_word": end - text_start,
    }
    overlaps = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(np.searchsorted(start, tokens.bounds), overlaps)


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition distinct items into blocks of at most ``max_bytes``, excluding each block's longest text."""
    items = materialize(
        benchmark.select("item_id", text_or_empty("text").alias("text")).distinct()
    )
    size, n_blocks = octet_length("text") + 16, 1
    while True:
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(size) - F.max(size)).alias("size")
        )
        largest_size = block_sizes.agg(F.max("size")).first()[0] or 0
        if largest_size <= max_bytes:
            return [items.filter(block_id == i) for i in range(n_blocks)]
        n_blocks = math.ceil(1.1 * n_blocks * largest_size / max_bytes)


def _find_block_overlaps(
    block: DataFrame, text_column: str, rule: OverlapRule
) -> Column:
    """Return an array column of each text's overlaps with the items in one block."""
    fields = f"item_id: {block.schema['item_id'].dataType.simpleString()}, start_word: long, end_word: long"
    scan = partial(
        _find_batch_overlaps,
        index=_index(block.toArrow().sort_by("item_id"), rule),
        rule=rule,
    )
    return map_texts(scan, f"array<struct<{fields}>>", text_or_empty(text_column))


def _scan_blocks_sequentially(
    blocks: list[DataFrame], scan: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Union the scan results, materializing each before reading the next block so only one index exists at a time."""
    return reduce(DataFrame.union, (materialize(scan(block)) for block in blocks))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rule: OverlapRule = DEFAULT_RULE,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Return the document id and ``item_id, start_word, end_word`` for every span that overlaps a benchmark item.

    ``benchmark`` has columns ``item_id, text``. Texts are scanned in full. Word offsets are zero-based and
    end-exclusive. Null and empty texts on either side never match, and empty input returns no rows. Duplicate
    rows count once, null is a valid id, and no other columns are read.
    """

    def scan_block(block: DataFrame) -> DataFrame:
        return docs.select(
            id_column, inline(_find_block_overlaps(block, text_column, rule))
        )

    return _scan_blocks_sequentially(
        _split_benchmark(benchmark, max_block_bytes), scan_block
    ).distinct()


def mark_contaminated(
    docs: DataFrame, overlaps: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return each row's id, ``contaminated``, ``n_items`` and ``longest_overlap`` (in words).

    ``overlaps`` is the output of ``find_overlaps``. Rows with the same id get the same values.
    """
    stats = overlaps.groupBy(col(id_column).alias("leak_id")).agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max(col("end_word") - col("start_word")).alias("longest_overlap"),
    )
    marked = docs.select(col(id_column).alias("id")).join(
        materialize_with_join_hint(stats), expr("id <=> leak_id"), "left"
    )
    return marked.select(
        col("id").alias(id_column),
        col("n_items").isNotNull().alias("contaminated"),
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("n_items", "longest_overlap")
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rule: OverlapRule = DEFAULT_RULE,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Drop rows in which ``find_overlaps`` finds a match, preserving all columns and duplicate clean rows.

    Each row is filtered on its own text, even if ids are null or non-unique. A single-block benchmark needs only
    a filter. With multiple blocks, the contaminated keys from all blocks are unioned and removed in one anti join.
    """
    blocks = _split_benchmark(benchmark, max_block_bytes)
    if len(blocks) == 1:
        return docs.filter(
            F.size(_find_block_overlaps(blocks[0], text_column, rule)) == 0
        )
    # Include the id in the join key to avoid skew from heavily duplicated texts.
    key_column = unique_column_name(docs, "key")
    keyed = docs.withColumn(key_column, row_key(id_column, text_column))

    def find_contaminated_keys(block: DataFrame) -> DataFrame:
        return keyed.filter(
            F.size(_find_block_overlaps(block, text_column, rule)) > 0
        ).select(key_column)

    return filter_by_ids(
        keyed,
        key_column,
        _scan_blocks_sequentially(blocks, find_contaminated_keys),
        "left_anti",
    ).drop(key_column)
