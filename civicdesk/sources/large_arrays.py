"""Read arbitrarily large JSON array files in parallel, using multiple tasks per file.

Spark splits a file at closing braces, but a task cannot tell whether its split starts inside a string or at what
nesting depth. Each chunk therefore first computes its quote parity and its net depth change for both cases (starting
inside or outside a string). Prefix sums over these values give each chunk its actual starting state, from which it
finds the end of its last document. The bytes between two such boundaries form a smaller standalone array.
"""

import re
import sys
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    try_validate_utf8,
)

from civicdesk.operators.json_shapes import with_array_check
from civicdesk.operators.skew import lookup_join
from civicdesk.sources.scratch import materialize

# Pickle this module's functions by value so that workers don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 19

_CHUNK_KEY = ["file", "split", "number"]
_DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)


def _scan_quotes_and_brackets(chunk: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each byte, the running parity of unescaped quotes and its depth change if outside a string."""
    data = np.frombuffer(re.sub(rb'\\[\\"]', b"__", chunk), np.uint8)
    return np.cumsum(data == ord('"'), dtype=np.uint8) & 1, _DEPTH_DELTAS.take(data)


def _build_chunks(fragments_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Concatenate fragments into chunks, restoring closing braces, and compute their quote parity and depth changes."""

    def build_chunk_batch(
        split_key: tuple, chunk_index: int, chunk: bytes
    ) -> pa.RecordBatch:
        parity, deltas = _scan_quotes_and_brackets(chunk)
        row = (
            *split_key,
            chunk_index,
            chunk,
            int(parity[-1]),
            [int(deltas[parity == in_string].sum()) for in_string in (0, 1)],
        )
        return pa.record_batch(
            [[value] for value in row], [*_CHUNK_KEY, "bytes", "n_quotes", "deepens"]
        )

    def merge_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for split_key, split_rows in groupby(rows, lambda row: row[:2]):
            chunk, chunk_index = bytearray(), 0
            for *_, fragment in split_rows:
                if len(chunk) >= chunk_bytes:
                    yield build_chunk_batch(split_key, chunk_index, bytes(chunk))
                    chunk, chunk_index = bytearray(), chunk_index + 1
                chunk += fragment + b"}"
            yield build_chunk_batch(split_key, chunk_index, bytes(chunk))

    schema = "file string, split long, number long, bytes binary, n_quotes long, deepens array<long>"
    return materialize(fragments_df.mapInArrow(merge_fragments, schema))


def _find_last_document_ends(
    chunks: pa.Array, in_strings: pa.Array, depths: pa.Array
) -> pa.Array:
    """Return the offset just past the last top-level element in each chunk, or 0 if no element ends in it."""
    end_offsets = []
    for chunk, in_string, depth in zip(
        chunks.to_pylist(), in_strings.to_pylist(), depths.to_pylist(), strict=True
    ):
        parity, deltas = _scan_quotes_and_brackets(chunk)
        deltas = deltas * (parity == in_string)
        end_offsets.append(
            np.flatnonzero((deltas < 0) & (depth + np.cumsum(deltas) == 1)).max(
                initial=-1
            )
            + 1
        )
    return pa.array(end_offsets, pa.int32())


def _exclusive_running_sum(value: Column, *order_by: str) -> Column:
    return F.sum(value).over(Window.partitionBy("file").orderBy(*order_by)) - value


def _split_at_element_boundaries(chunks: DataFrame) -> DataFrame:
    """Return ``file, piece, bytes`` for each piece ending at a top-level element, plus each file's trailing bytes."""
    order_by = _CHUNK_KEY[1:]
    start_states_df = (
        chunks.select(
            *_CHUNK_KEY,
            "deepens",
            (_exclusive_running_sum(col("n_quotes"), *order_by) % 2)
            .cast("int")
            .alias("in_string"),
        )
        .withColumn(
            "depth", _exclusive_running_sum(get("deepens", "in_string"), *order_by)
        )
        .drop("deepens")
    )
    end_offset = arrow_udf(_find_last_document_ends, "int")(
        "bytes", "in_string", "depth"
    )
    boundaries_df = lookup_join(chunks, start_states_df, _CHUNK_KEY).select(
        *_CHUNK_KEY, end_offset.alias("cut")
    )
    numbered_df = boundaries_df.withColumn(
        "piece", _exclusive_running_sum((col("cut") > 0).cast("int"), *order_by)
    )
    split_expr = "posexplode(array(substr(bytes, 1, cut), substr(bytes, cut + 1))) as (half, part)"
    sorted_parts = sort_array(collect_list(struct(*order_by, "part")))["part"]
    return (
        lookup_join(chunks, numbered_df, _CHUNK_KEY)
        .selectExpr(*_CHUNK_KEY, "piece", "cut", split_expr)
        .groupBy("file", expr("if(cut > 0, piece + half, piece) as piece"))
        .agg(array_join(sorted_parts.cast("array<string>"), "").alias("bytes"))
    )


def read_split_arrays(files_df: DataFrame) -> DataFrame:
    """Split JSON array files into smaller arrays, returning ``path, modificationTime, content, first_pos``.

    ``first_pos`` is the position in the file of each array's first element. ``files_df`` comes from the
    ``binaryFile`` source, and its content column is not read. Validation is still all-or-nothing: a file that
    is not exactly one array of objects yields a single row with null content.
    """
    files_df = materialize(
        files_df.selectExpr(
            "_metadata.file_path as file", "path", "modificationTime", "length"
        )
    )
    escaped_paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path) for row in files_df.collect()
    ]
    text_df = files_df.sparkSession.read.text(escaped_paths, lineSep="}")
    fragments_df = text_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "binary(value)"
    )
    elements = regexp_replace(try_validate_utf8("bytes"), r"\A[ \t\n\r]*[\[,]", "")
    pieces_df = materialize(
        _split_at_element_boundaries(_build_chunks(fragments_df, CHUNK_BYTES)).select(
            "file",
            "piece",
            concat(lit("["), elements, lit("]")).alias("content"),
            regexp_extract("bytes", r"\A[ \t\n\r]*([\[,]|](?=[ \t\n\r]*}\z))", 1).alias(
                "opening"
            ),
            octet_length("bytes").alias("n_bytes"),
        )
    )

    # A closing brace is also appended to the last fragment, so a valid file grows by exactly one byte.
    is_valid_expr = """
        if(is_last, opening = ']' and piece > 0 and n_read = length + 1,
           opening = if(piece = 0, '[', ',') and parsed.n_elements > 0 and parsed.first_bad_pos is null) <=> true
    """
    validated_df = (
        lookup_join(
            with_array_check(pieces_df, "content").drop("content"), files_df, ["file"]
        )
        .withColumn("is_last", expr("piece = max(piece) over (partition by file)"))
        .withColumn("n_read", expr("sum(n_bytes) over (partition by file)"))
        .withColumn(
            "accepted", expr(f"bool_and({is_valid_expr}) over (partition by file)")
        )
        .withColumn(
            "first_pos",
            _exclusive_running_sum(col("parsed.n_elements"), "piece").cast("int"),
        )
        .select(
            "file",
            "piece",
            "path",
            "modificationTime",
            "is_last",
            "accepted",
            "first_pos",
        )
    )
    return (
        lookup_join(pieces_df, validated_df, ["file", "piece"])
        .filter("accepted != is_last")
        .selectExpr(
            "path",
            "modificationTime",
            "if(accepted, content, null) as content",
            "first_pos",
        )
    )
