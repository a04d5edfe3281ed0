"""Near-duplicate detection by SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from civicdesk.llm.frames import (
    filter_by_ids,
    row_key,
    unique_column_name,
    text_or_empty,
)
from civicdesk.llm.gray_index import PAGE_SIZE, find_spanning_edges
from civicdesk.llm.tokens import map_texts
from civicdesk.operators.components import connected_components
from civicdesk.operators.skew import salted_join
from civicdesk.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_HASH_SEED = 42
_VOTE_BATCH_SIZE = 2**16 - 1


def _fingerprint(text: bytes, shingle_words: int) -> int:
    # bytes.lower() only affects A-Z, and bytes.split() only splits on ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).view(np.int64).item()


def simhash(text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute each text's SimHash fingerprint by bitwise majority vote over the XXH64 hashes of its word shingles.

    Every occurrence of a shingle counts. A text with fewer than ``shingle_words`` words forms a single shingle.
    Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return map_texts(
        compute_fingerprints, "long", text_or_empty(text_column).cast("binary")
    )


def group_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Cluster near-duplicate documents, returning the id, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the minimum id
    in the connected component. It is null only if all ids in the component are null. Null and empty texts have
    fingerprint 0 and are clustered normally. Duplicate rows get the same result, and empty input returns no
    rows. Only the id and text columns are read.
    """
    fingerprint = simhash(text_column, shingle_words).alias("code")
    doc_codes = materialize(docs.select(col(id_column).alias("id"), fingerprint))
    # Deduplicate by fingerprint so that any number of exact duplicates is processed as one row.
    codes = materialize(doc_codes.groupBy("code").agg(F.min("id").alias("first_id")))
    components = connected_components(
        find_spanning_edges(codes, max_distance, page_size)
    ).toDF("code", "component")
    members = materialize(components.join(codes.hint("merge"), "code"))
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    component_ids = salted_join(members, min_ids, ["component"], ["code"]).select(
        "code", "smallest_id"
    )
    groups = codes.join(component_ids.hint("merge"), "code", "left")
    return salted_join(doc_codes, groups, ["code"], ["id"]).select(
        col("id").alias(id_column),
        col("code").alias("fingerprint"),
        coalesce("smallest_id", "first_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, preserving all columns.

    The row with the minimum id is kept; a null id is chosen only if the group has no other. Ties are broken by
    text hash, and identical rows are deduplicated. Rows that share an id across groups do not affect each other.
    """
    key = unique_column_name(docs, "key")
    keyed = docs.withColumn(key, row_key(id_column, text_column))
    groups = group_near_duplicates(
        keyed, key, text_column, shingle_words, max_distance
    ).toDF("id", "code", "first")
    key_stats = groups.groupBy("id").agg(
        expr("bool_or(id <=> first)").alias("stays"), count("*").alias("n_rows")
    )
    # Join only the duplicate keys: when there are few, the join side is small and the texts need no shuffle.
    duplicate_keys = materialize(key_stats.filter("not stays or n_rows > 1"))
    deduplicated = filter_by_ids(keyed, key, duplicate_keys.select("id"), "left_anti")
    retained_keys = duplicate_keys.filter("stays").select("id")
    if not retained_keys.isEmpty():
        deduplicated = deduplicated.union(
            filter_by_ids(keyed, key, retained_keys, "left_semi").dropDuplicates([key])
        )
    return deduplicated.drop(key)
