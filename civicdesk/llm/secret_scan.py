"""Secret scanning with regexes for known formats and a conditional random field (CRF) for the rest.

The CRF assigns each token a BIO tag (begin, inside or outside a secret). Its features are the token's shape,
neighbouring words and shapes, and document-level flags. Tokens are alphanumeric runs, single
punctuation marks, and line breaks. The model has a fixed size, and scanning needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, pmod, substring, xxhash64

from civicdesk.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainModel, fit_crf, viterbi
from civicdesk.llm.frames import seeded_uniform, text_or_empty
from civicdesk.llm.secret_examples import Example, planted_examples
from civicdesk.llm.tokens import (
    Tokens,
    byte_table,
    map_texts,
    combine_hashes,
    expand_counts,
    tokenize,
)

Span = tuple[str, int, int]

# Maps each kind to (regex, minimum secret length). The regex's last group captures the secret.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED = "tagged"

_WORD, _MARK = 1, 2
_BYTE_CLASSES = byte_table(
    {rb"[A-Za-z0-9\x80-\xff]": _WORD, rb"[!-/:-@\[-`{-~\n]": _MARK}
)
_CHARACTER_FLAGS = byte_table(
    {rb"[a-f]": 1, rb"[g-z]": 3, rb"[A-Z]": 4, rb"[0-9]": 8, rb"[\x80-\xff]": 16}
)
_CAPITALS_OR_DIGITS, _JUMBLED = 4 | 8, 32
_LENGTH_BUCKETS = np.searchsorted([3, 6, 9, 12, 16, 20, 28], np.arange(29), "right")
_N_FILE_KINDS, _WORD_BITS = 8, 15
_BLOCK, _N_BLOCKS = 1 << _WORD_BITS, 13
_PASSAGE_CHARS = 160


def _is_adjacent_to_previous(tokens: Tokens) -> np.ndarray:
    return tokens.neighbours(tokens.ends, -1, -1) == tokens.starts


def _token_shapes(tokens: Tokens) -> np.ndarray:
    """Encode each token's shape: character classes and length bucket for words, the byte value for punctuation.

    The lowest bit is set if the token directly follows the previous one, with no whitespace in between.
    """
    byte_flags = _CHARACTER_FLAGS.take(tokens.data)
    lengths = tokens.ends - tokens.starts
    char_flags = tokens.fold(np.bitwise_or, byte_flags).astype(np.int64)
    # Random strings switch between lowercase, uppercase and digits at about 60% of positions, identifiers at 30%.
    candidates = np.flatnonzero((char_flags & _CAPITALS_OR_DIGITS > 0) & (lengths >= 8))
    candidate_indices, offsets = expand_counts(lengths[candidates] - 1)
    positions = tokens.starts[candidates][candidate_indices] + offsets
    n_transitions = np.bincount(
        candidate_indices,
        (byte_flags[positions] ^ byte_flags[positions + 1]) & _CAPITALS_OR_DIGITS > 0,
        len(candidates),
    )
    char_flags[candidates[n_transitions > 0.38 * lengths[candidates]]] |= _JUMBLED
    word_shapes = char_flags << 3 | _LENGTH_BUCKETS.take(lengths, mode="clip")
    shapes = np.where(
        char_flags > 0, 256 + word_shapes, tokens.data.take(tokens.starts)
    )
    return shapes << 1 | _is_adjacent_to_previous(tokens)


def _document_flags(texts: pa.Array, tokens: Tokens) -> np.ndarray:
    """Return a 3-bit mask per text: high assignment density, high number density, and a private key header."""
    text_indices = tokens.owners()
    first_bytes = tokens.data.take(tokens.starts)
    n_tokens = np.diff(tokens.bounds)
    n_assignments = np.bincount(
        text_indices[(first_bytes == ord("=")) | (first_bytes == ord(":"))],
        minlength=len(texts),
    )
    n_numbers = np.bincount(
        text_indices[(first_bytes >= ord("0")) & (first_bytes <= ord("9"))],
        minlength=len(texts),
    )
    has_key_header = pc.match_substring(texts, "PRIVATE KEY-----").to_numpy(
        zero_copy_only=False
    )
    return (
        (20 * n_assignments > n_tokens) * 4
        + (20 * n_numbers > n_tokens) * 2
        + has_key_header
    )


def _feature_blocks(texts: pa.Array, tokens: Tokens) -> Iterator[np.ndarray]:
    """Yield an array of per-token values for each feature template. All values are less than ``_BLOCK``."""
    shapes = _token_shapes(tokens)
    token_hashes = (tokens.hashes(ignore_case=True) >> 64 - _WORD_BITS).view(np.int64)
    yield shapes >> 1
    yield shapes & 1
    yield shapes * _N_FILE_KINDS + np.repeat(
        _document_flags(texts, tokens), np.diff(tokens.bounds)
    )
    yield token_hashes
    for offset in (-4, -3, -2, -1, 1):
        yield tokens.neighbours(token_hashes, offset)
    shape_bigrams = (
        combine_hashes(shapes, tokens.neighbours(shapes, -1).view(np.uint64))
        >> 64 - _WORD_BITS
    ).view(np.int64)
    yield shape_bigrams
    for offset in (-1, 1, 2):
        yield tokens.neighbours(shape_bigrams, offset)


def fit_secret_tagger(examples: Sequence[Example]) -> ChainModel:
    """Fit a CRF tagger on texts annotated with the character spans of their secrets."""
    texts = pa.array([text for text, _ in examples], pa.string())
    tokens = tokenize(texts, _BYTE_CLASSES, single=_MARK)
    labels = np.full(len(tokens.starts), OUTSIDE)
    for offset, (text, spans) in zip(tokens.text_starts, examples, strict=False):
        for span in spans:
            start, stop = np.searchsorted(
                tokens.starts,
                [offset + len(text[:boundary].encode()) for boundary in span],
            )
            labels[start:stop] = np.where(
                np.arange(start, stop) == start, BEGIN, INSIDE
            )
    features = np.column_stack(
        list(_feature_blocks(texts, tokens))
    ) + _BLOCK * np.arange(_N_BLOCKS)
    return fit_crf(features, labels, tokens.bounds, _BLOCK * _N_BLOCKS)


def bootstrap_secret_tagger(
    docs: DataFrame, text_column: str = "text", n_examples: int = 4_000
) -> ChainModel:
    """Train a tagger on an unlabelled corpus by injecting synthetic credentials into ``n_examples`` passages.

    Sampling is deterministic. Passages that may contain a real secret (a long token with a digit, or an
    assignment) are excluded to avoid labelling it as a negative. An empty input still produces a working tagger.
    """
    text = text_or_empty(text_column)
    # Downsample first so the data returned by tasks scales with the sample size, not the number of tasks.
    sample_df = docs.filter(seeded_uniform(0, text) * docs.count() < 2 * n_examples)
    start = pmod(xxhash64(text), greatest(length(text) - _PASSAGE_CHARS, lit(1)))
    passages_df = sample_df.select(
        substring(text, (start + 1).cast("int"), _PASSAGE_CHARS).alias("passage")
    ).distinct()
    passages = [
        row.passage
        for row in passages_df.orderBy(xxhash64("passage")).limit(n_examples).collect()
    ]
    clean_passages = [
        passage
        for passage in passages
        if not re.search(r"[:=]|(?=\w*\d)\w{12}", passage)
    ]
    return fit_secret_tagger(planted_examples(clean_passages, n_examples))


def _find_pattern_spans(
    texts: pa.Array, whole_matches: bool
) -> Iterator[tuple[int, Span]]:
    for kind, (pattern, min_length) in PATTERNS.items():
        # Prefilter with Arrow so the Python regex only runs on the few texts that match.
        for text_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[text_index].as_py(), re.ASCII):
                if len(match[match.lastindex]) >= min_length:
                    yield text_index, (
                        kind,
                        *match.span(0 if whole_matches else match.lastindex),
                    )


def _find_tagged_spans(
    texts: pa.Array, tagger: ChainModel
) -> Iterator[tuple[int, Span]]:
    tokens = tokenize(texts, _BYTE_CLASSES, single=_MARK)
    emissions = np.zeros((3, len(tokens.starts)), np.float32)
    for block, values in enumerate(_feature_blocks(texts, tokens)):
        for label in (BEGIN, INSIDE):
            emissions[label] += tagger.weights[
                label, block * _BLOCK : (block + 1) * _BLOCK
            ].take(values)
    # A secret cannot continue across whitespace between tokens.
    emissions[INSIDE, ~_is_adjacent_to_previous(tokens)] = -np.inf
    labels = viterbi(emissions.T, tokens.bounds, tagger.transitions)
    first_tokens = np.flatnonzero(
        (labels == BEGIN)
        | (labels == INSIDE) & (tokens.neighbours(labels, -1) == OUTSIDE)
    )
    last_tokens = np.flatnonzero(
        (labels != OUTSIDE) & (tokens.neighbours(labels, 1) != INSIDE)
    )
    text_indices = np.searchsorted(tokens.bounds, first_tokens, "right") - 1
    byte_offsets = np.stack(
        [
            tokens.text_starts[text_indices],
            tokens.starts[first_tokens],
            tokens.ends[last_tokens],
        ]
    )
    char_offsets = byte_offsets - np.searchsorted(
        np.flatnonzero(tokens.data & 0xC0 == 0x80), byte_offsets
    )
    for text_index, (text_start, start, end) in zip(
        text_indices.tolist(), char_offsets.T.tolist(), strict=True
    ):
        yield text_index, (TAGGED, start - text_start, end - text_start)


def _sort_and_deduplicate_spans(spans: list[Span]) -> Iterator[Span]:
    """Yield spans stably sorted by start offset, dropping tagger spans already covered by a pattern match."""
    max_end = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != TAGGED or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def find_secrets(
    docs: DataFrame,
    tagger: ChainModel,
    text_column: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind, start, end`` of each secret in the row's full text.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by start, then in ``PATTERNS`` order with
    tagger spans last. Null and empty texts have no spans, duplicate rows get identical spans, and an empty input
    returns no rows. An existing ``secrets`` column is replaced.

    An ``assign`` span covers only the assigned value, or starts at the key name if ``whole_matches`` is set.
    """

    def scan_texts(texts: pa.Array) -> pa.Array:
        spans_by_text = [[] for _ in range(len(texts))]
        for text_index, span in (
            *_find_pattern_spans(texts, whole_matches),
            *_find_tagged_spans(texts, tagger),
        ):
            spans_by_text[text_index].append(span)
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(
            [list(_sort_and_deduplicate_spans(spans)) for spans in spans_by_text],
            pa.list_(span_type),
        )

    spans = map_texts(
        scan_texts,
        "array<struct<kind: string, start: long, end: long>>",
        text_or_empty(text_column),
    )
    return docs.withColumn("secrets", spans)
