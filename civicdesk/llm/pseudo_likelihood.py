"""Language-model scoring with masked pseudo-likelihood (Salazar et al., 2020).

Each token is masked in turn and predicted from two tokens on each side; a text's score is the sum of those
log-probabilities. Texts are tokenized on ASCII whitespace. The network predicts a token's class: each frequent
token has a dedicated class, and rare tokens are hashed into shared classes by suffix and capitalization.
Exact corpus counts then give a token's probability within its class, so the vocabulary size is unbounded.

Training is data-parallel. In each sync round, every task trains on its partition of a new subset of the
documents, and Spark averages the parameters. Together, the rounds make one epoch over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    explode,
    floor,
    length,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
)

from civicdesk.llm import window_network as network
from civicdesk.llm.frames import seeded_uniform, text_or_empty
from civicdesk.llm.tokens import (
    Tokens,
    byte_table,
    map_texts,
    combine_hashes,
    text_slices,
    tokenize,
)
from civicdesk.sources.scratch import materialize

N_SHARED_CLASSES = 1024
N_FREQUENT = network.N_CLASSES - N_SHARED_CLASSES

_BYTE_CLASSES = byte_table({rb"[^\x20\x09-\x0D]": 1})
_UPPERCASE_BYTES = byte_table({rb"[A-Z]": 1})
_BATCH_TOKENS = 1024
_TOKENS_PER_COUNT = 4_000_000
# Pseudo-count for an unseen token. Each shared class reserves a total count of 1 for unseen tokens.
_UNSEEN_COUNT = 0.01


class Lexicon(NamedTuple):
    """Frequent token keys and corpus token counts per class. Frequent class ids follow the shared class ids."""

    frequent_keys: np.ndarray
    class_counts: np.ndarray

    def classify(self, keys: np.ndarray) -> np.ndarray:
        """Return the class id of each token key."""
        rank = pc.index_in(keys, pa.array(self.frequent_keys)).fill_null(-1).to_numpy()
        return np.where(
            rank >= 0, N_SHARED_CLASSES + rank, keys & (N_SHARED_CLASSES - 1)
        )


@dataclass(frozen=True)
class MaskedModel:
    """A lexicon, trained network parameters, and the corpus count of each distinct token (``key, n``)."""

    lexicon: Lexicon
    parameters: np.ndarray
    token_counts: DataFrame


def token_keys(texts: pa.Array) -> tuple[Tokens, np.ndarray]:
    """Return the tokens and their hash keys. A key's low bits encode the shared class used if the token is rare."""
    tokens = tokenize(texts, _BYTE_CLASSES)
    signature = _UPPERCASE_BYTES.take(tokens.data.take(tokens.starts)).astype(np.uint32)
    for end_offset in (2, 1):
        signature = signature << 8 | tokens.data.take(
            np.maximum(tokens.ends - end_offset, tokens.starts)
        )
    class_mask = np.uint64(N_SHARED_CLASSES - 1)
    return tokens, (
        tokens.hashes() & ~class_mask | combine_hashes(signature, 0) & class_mask
    ).view(np.int64)


def context_windows(tokens: Tokens, classes: np.ndarray) -> np.ndarray:
    """Return one row per token with the classes of its context tokens, excluding the token itself."""
    return np.column_stack(
        [
            tokens.neighbours(classes, offset, network.PADDING_CLASS)
            for offset in network.CONTEXT_OFFSETS
        ]
    )


def _iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        batch["text"][text_slice]
        for batch in batches
        for text_slice in text_slices(batch["text"])
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_keys(key_buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(key_buffer), return_counts=True)),
            ["key", "n"],
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_buffer = []
        for chunk in _iter_text_slices(batches):
            key_buffer.append(token_keys(chunk)[1])
            if sum(map(len, key_buffer)) >= _TOKENS_PER_COUNT:
                yield count_keys(key_buffer)
                key_buffer = []
        if key_buffer:
            yield count_keys(key_buffer)

    return (
        texts.mapInArrow(count_partition, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def _build_lexicon(token_counts: DataFrame) -> Lexicon:
    # Prefilter by a minimum count; otherwise every partition would send its own top tokens to a single task.
    bit_length_counts = dict(token_counts.groupBy(length(F.bin("n"))).count().collect())
    valid_cutoffs = [
        bits
        for bits in bit_length_counts
        if sum(n for b, n in bit_length_counts.items() if b >= bits) >= N_FREQUENT
    ]
    candidates_df = token_counts.filter(
        col("n") >= 1 << max(valid_cutoffs, default=1) - 1
    )
    frequent_tokens = (
        candidates_df.orderBy(desc("n"), "key").limit(N_FREQUENT).toArrow()
    )
    shared_counts = (
        token_counts.groupBy(pmod("key", lit(N_SHARED_CLASSES)))
        .agg(F.sum("n"))
        .toArrow()
    )
    keys = frequent_tokens["key"].to_numpy()
    counts = frequent_tokens["n"].to_numpy()
    class_counts = np.zeros(network.N_CLASSES, np.int64)
    class_counts[shared_counts[0].to_numpy()] = shared_counts[1].to_numpy()
    np.subtract.at(class_counts, keys % N_SHARED_CLASSES, counts)
    class_counts[N_SHARED_CLASSES : N_SHARED_CLASSES + len(keys)] = counts
    return Lexicon(keys, class_counts)


def _train_and_average(
    texts: DataFrame,
    lexicon: Lexicon,
    parameters: np.ndarray,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Train on each partition starting from ``parameters`` and average the results, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = network.Trainer(parameters, learning_rate)
        rng = np.random.default_rng(seed)
        n_tokens = 0
        for chunk in _iter_text_slices(batches):
            tokens, keys = token_keys(chunk)
            classes = lexicon.classify(keys)
            windows = context_windows(tokens, classes)
            shuffled_indices = rng.permutation(len(keys))
            for start in range(0, len(shuffled_indices), _BATCH_TOKENS):
                batch_indices = shuffled_indices[start : start + _BATCH_TOKENS]
                trainer.step(
                    windows.take(batch_indices, axis=0), classes.take(batch_indices)
                )
            n_tokens += len(keys)
        if n_tokens:
            param_indices = np.arange(len(parameters), dtype=np.int32)
            yield pa.record_batch(
                {
                    "i": param_indices,
                    "value": trainer.parameters,
                    "n": np.full(len(param_indices), n_tokens),
                }
            )

    trained_df = texts.mapInArrow(train_partition, "i int, value float, n long")
    means = (
        trained_df.groupBy("i")
        .agg(F.sum(col("value").cast("double") * col("n")) / F.sum("n"))
        .toArrow()
    )
    averaged = parameters.copy()
    averaged[means[0].to_numpy()] = means[1].to_numpy()
    return averaged


def fit_masked_model(
    docs: DataFrame,
    text_column: str = "text",
    n_syncs: int = 3,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> MaskedModel:
    """Fit a masked language model on all tokens in ``text_column``. No other column is read.

    Null and empty texts are ignored, and duplicate rows count each time. If there are no tokens, every class is
    equally likely. The weights depend slightly on how the input is partitioned.
    """
    texts = docs.select(text_or_empty(text_column).alias("text"))
    token_counts = materialize(_count_tokens(texts))
    lexicon = _build_lexicon(token_counts)
    parameters = network.initialize_parameters(lexicon.class_counts, seed)
    for sync in range(n_syncs):
        subset_df = texts.filter(floor(seeded_uniform(seed, "text") * n_syncs) == sync)
        parameters = _train_and_average(
            subset_df, lexicon, parameters, learning_rate / (1 + sync), seed + sync
        )
    return MaskedModel(lexicon, parameters, token_counts)


def _score_classes(
    texts: pa.Array, lexicon: Lexicon, parameters: np.ndarray
) -> pa.Array:
    """Return each text's token count, base score and rare token keys. The score treats rare tokens as unseen."""
    tokens, keys = token_keys(texts)
    classes = lexicon.classify(keys)
    windows = context_windows(tokens, classes)
    scores = np.zeros(len(keys))
    for start in range(0, len(keys), _BATCH_TOKENS):
        # Pad the last batch, because a different matrix shape would change floating-point rounding.
        batch_indices = np.minimum(
            np.arange(start, start + _BATCH_TOKENS), len(keys) - 1
        )
        scores[batch_indices] = network.compute_log_probabilities(
            parameters, windows.take(batch_indices, axis=0), classes.take(batch_indices)
        )
    rare_indices = np.flatnonzero(classes < N_SHARED_CLASSES)
    scores[rare_indices] += np.log(_UNSEEN_COUNT / (lexicon.class_counts + 1)).take(
        classes[rare_indices]
    )
    fields = {
        "n_tokens": np.diff(tokens.bounds),
        "score": np.bincount(tokens.owners(), scores, len(texts)).astype(np.float64),
        "rare_keys": pa.ListArray.from_arrays(
            np.searchsorted(rare_indices, tokens.bounds), keys[rare_indices]
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def score_documents(
    docs: DataFrame,
    model: MaskedModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each row's full text, returning its id, ``n_tokens``, ``log_pseudo_likelihood`` and ``pseudo_perplexity``.

    Scores use natural logarithms, and a lower perplexity means a more predictable text. A null or blank text has
    no tokens, a score of 0 and a null perplexity. Rows are scored independently even if they share an id, and
    duplicate rows agree to single precision. An empty input returns no rows. No other column is read.
    """
    lexicon = model.lexicon
    parameters = model.parameters
    base_scores = map_texts(
        lambda texts: _score_classes(texts, lexicon, parameters),
        "struct<n_tokens: long, score: double, rare_keys: array<long>>",
        text_or_empty(text_column),
    )
    scored_df = docs.select(
        col(id_column).alias("id"), base_scores.alias("partial")
    ).select("id", "partial.*")
    scored_df = materialize(scored_df.withColumn("row", monotonically_increasing_id()))
    # Join only rare tokens. Frequent tokens would skew the join and are already fully scored by the network.
    rare_counts_df = scored_df.select("row", explode("rare_keys").alias("key")).join(
        model.token_counts.hint("shuffle_hash"), "key"
    )
    adjustments_df = rare_counts_df.groupBy("row").agg(
        F.sum(log(col("n") / _UNSEEN_COUNT)).alias("gain")
    )
    total_score = col("score") + coalesce("gain", lit(0))
    return scored_df.join(adjustments_df.hint("merge"), "row", "left").select(
        col("id").alias(id_column),
        "n_tokens",
        total_score.alias("log_pseudo_likelihood"),
        exp(-try_divide(total_score, "n_tokens")).alias("pseudo_perplexity"),
    )
