"""Connected components that scale to long chains and high-degree nodes."""

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, least, lit, sort_array, xxhash64

from civicdesk.operators.skew import salted_join
from civicdesk.sources.scratch import materialize

# Pickle this module's functions by value so that workers don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of edges a task holds in memory at once, regardless of partition size.
EDGES_PER_CHUNK = 1_000_000


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return a copy of ``roots`` (each node's smallest connected node) updated with the edges ``src, dst``."""
    roots = roots.copy()
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _find_chunk_roots(edges: pa.Table) -> list[pa.RecordBatch]:
    """Map each node in a chunk of edges to the smallest node it is connected to within that chunk."""
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
    nodes = pc.unique(endpoints).sort()
    src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    roots = merge_roots(np.arange(len(nodes), dtype=src.dtype), src, dst)
    return pa.table({"node": nodes, "root": nodes.take(roots)}).to_batches()


def _contract_edges(edges_df: DataFrame, level: int, edges_per_chunk: int) -> DataFrame:
    """Return ``node, roots``: each node's distinct roots across all chunks, in ascending order."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield from _find_chunk_roots(pa.Table.from_batches(chunk))
                chunk = []
        if chunk:
            yield from _find_chunk_roots(pa.Table.from_batches(chunk))

    node_type = edges_df.schema["a"].dataType.simpleString()
    # Partition each edge by one endpoint, chosen by a per-level hash. Rebalancing splits skewed partitions.
    partition_key = least(xxhash64("a", lit(level)), xxhash64("b", lit(level)))
    return (
        edges_df.withColumn("meeting_point", partition_key)
        .hint("rebalance", "meeting_point")
        # A retried task must produce the same chunks, since part of its earlier output may already be in use.
        .sortWithinPartitions("meeting_point", "a", "b")
        .select("a", "b")
        .mapInArrow(find_roots, f"node {node_type}, root {node_type}")
        .groupBy("node")
        .agg(sort_array(collect_set("root")).alias("roots"))
    )


def connected_components(
    edges_df: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``node, component`` for the undirected edges ``a, b``; a component's id is its smallest node.

    Each task contracts its local edges. A node assigned different roots in different chunks links
    those roots, producing a smaller graph for the next level. The graph shrinks by a constant
    factor at each level, so a chain of n nodes takes O(log n) levels.
    """
    labels_by_level = []
    for level in count():
        contracted_df = materialize(_contract_edges(edges_df, level, edges_per_chunk))
        labels_by_level.append(
            contracted_df.selectExpr("node", "roots[0] as component")
        )
        root_edges_df = contracted_df.filter("size(roots) > 1").selectExpr(
            "roots[0] as a", "explode(slice(roots, 2, size(roots))) as b"
        )
        if root_edges_df.isEmpty():
            break
        edges_df = root_edges_df.distinct()

    labels_df = labels_by_level.pop()
    for child_labels_df in reversed(labels_by_level):
        parent_labels_df = labels_df.selectExpr(
            "node as component", "component as merged"
        )
        merged_df = salted_join(
            child_labels_df, parent_labels_df, ["component"], ["node"], "left"
        )
        labels_df = merged_df.selectExpr(
            "node", "coalesce(merged, component) as component"
        )
    return labels_df


def label_groups(members_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return ``node, group_id, group_size`` for each distinct ``node`` in ``members_df``, by connected component.

    Edges may pass through non-member nodes, which are never used as a group id or counted in its size.
    """
    components_df = materialize(
        connected_components(edges_df).join(members_df, "node", "left_semi")
    )
    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    labelled_df = salted_join(
        components_df, groups_df.filter("group_size > 1"), ["component"], ["node"]
    )
    return members_df.join(labelled_df, "node", "left").selectExpr(
        "node",
        "coalesce(group_id, node) as group_id",
        "coalesce(group_size, 1) as group_size",
    )
