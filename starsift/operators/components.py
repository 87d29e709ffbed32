"""Connected components by iterative graph contraction.

At each level, edges are partitioned by node. Each task computes the components of its local edges, and these groups
become the nodes of the next level. A group is labelled by its member with the lowest hash. The hash is reseeded at
each level, so even a long chain shrinks by a constant factor per level (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    size,
    struct,
)

from starsift.operators.joins import repartition_by_key, lookup_join
from starsift.scratch import drop_materialized, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = EDGES_IN_MEMORY
) -> DataFrame:
    """Return ``(node, component)`` for each node in a two-column table of undirected ``edges``, ignoring self-loops.

    ``component`` is an arbitrary member of the component. Each task buffers about ``edges_in_memory`` edges at a
    time, and the edges of a high-degree node are split across several tasks.
    """
    edges = edges.toDF("a", "b").where(col("a") != col("b"))
    node_type = edges.schema["a"].dataType.simpleString()
    forward_edge = struct("a", "b")
    reverse_edge = struct(col("b").alias("a"), col("a").alias("b"))
    levels = []
    while True:
        symmetric_edges = materialize(
            edges.select(inline(array(forward_edge, reverse_edge))), "edges"
        )
        partitioned_edges = repartition_by_key(
            symmetric_edges, "a", ["b"]
        ).sortWithinPartitions("a", "b")
        merge_fn = partial(
            _merge_locally, level=len(levels), edges_in_memory=edges_in_memory
        )
        memberships = partitioned_edges.mapInArrow(
            merge_fn, f"node {node_type}, group {node_type}"
        )
        # A node is in at most one group per chunk of edges, which keeps these sets small.
        groups = materialize(
            memberships.groupBy("node").agg(collect_set("group").alias("groups")),
            "components",
        )
        drop_materialized(symmetric_edges)
        levels.append(groups)
        boundary_nodes = groups.where(size("groups") > 1)
        if boundary_nodes.isEmpty():
            break
        group_edges = boundary_nodes.select(
            array_min("groups").alias("a"), explode("groups").alias("b")
        )
        edges = group_edges.where(col("a") != col("b")).distinct()

    component_id = array_min("groups").alias("component")
    checkpoint = levels.pop()
    components = checkpoint.select("node", component_id)
    for level in reversed(levels):
        parent_mapping = components.select(
            col("node").alias("component"), col("component").alias("merged")
        )
        joined = lookup_join(
            level.select("node", component_id),
            parent_mapping,
            "component",
            ["node"],
            "left",
        )
        components = materialize(
            joined.select("node", coalesce("merged", "component").alias("component")),
            "components",
        )
        drop_materialized(checkpoint, level)
        checkpoint = components
    return components


def _merge_locally(
    batches: Iterator[pa.RecordBatch], level: int, edges_in_memory: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= edges_in_memory:
            yield _local_components(pa.Table.from_batches(buffer), level)
            buffer, num_edges = [], 0
    if num_edges:
        yield _local_components(pa.Table.from_batches(buffer), level)


def _local_components(edges: pa.Table, level: int) -> pa.RecordBatch:
    """Return ``(node, group)`` for the connected components of one chunk of edges."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    hashes = pd.util.hash_array(
        endpoints.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    hash_order = np.argsort(pd.util.hash_array(hashes + np.uint64(level)))
    src, dst = np.argsort(hash_order)[endpoints.indices.to_numpy()].reshape(2, -1)

    root = np.arange(len(hash_order))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch({"node": nodes, "group": nodes.take(root)})
