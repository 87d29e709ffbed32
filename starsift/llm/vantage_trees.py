"""Exact Hamming range search over 64-bit fingerprints, using distributed vantage-point trees.

Each node partitions its fingerprints into rings by distance to its vantage point. By the triangle inequality, a query
at distance ``q`` from the vantage point is at least ``|q - r|`` from every fingerprint in ring ``r``.

Over all 64 bits, distances concentrate around 32, so that bound would prune very little. Each level therefore measures
distance on a disjoint set of bits, which makes the lower bounds along a path additive. By the pigeonhole principle,
close fingerprints nearly match on at least one segment of their bits. Each tree starts on a different segment and
follows only branches within one bit on that segment, so every close pair is found by at least one tree.

The trees are implicit. A fingerprint's path is an integer whose digits are its ring indices, so a subtree is a range
of the sorted paths and a shard is a contiguous range of subtrees. Each fingerprint is indexed in one shard per tree,
and is also routed as a query to the shards that its search radius overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from starsift.llm.arrays import split_by_weight, expand_ranges, mix64, union_components
from starsift.session import get_shuffle_partitions

BITS_PER_LEVEL = 2
LEVELS = 64 // BITS_PER_LEVEL
RINGS = BITS_PER_LEVEL + 1

LEAF_SIZE = 16
SHARD_SIZES = (1_000, 200_000)
BATCH_SIZE = 1 << 17


class VantageTree(NamedTuple):
    """A tree that searches within ``own_radius`` on its first ``own_levels`` levels, and within ``radius`` overall."""

    first_level: int
    own_levels: int
    own_radius: int
    radius: int

    def distances(
        self, fingerprints: np.ndarray, nodes: np.ndarray, level: int
    ) -> np.ndarray:
        """Return the Hamming distance on this level's bits to each node's vantage point (a hash of its path)."""
        shift = (self.first_level + level) % LEVELS * BITS_PER_LEVEL
        mask = np.uint64((2**BITS_PER_LEVEL - 1) << shift)
        return np.bitwise_count((fingerprints ^ mix64(nodes)) & mask).astype(np.int8)

    def paths(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's path from the root. Paths are below 2**53, so doubles represent them exactly."""
        nodes = np.zeros(len(fingerprints), np.int64)
        for level in range(LEVELS):
            nodes = nodes * RINGS + self.distances(fingerprints, nodes, level)
        return nodes

    def descend(
        self, queries: np.ndarray, paths: np.ndarray, leaf_size: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the subtrees to scan, as query indices with ``start`` and ``stop`` offsets into sorted ``paths``.

        Subtrees to the left of a query's path are skipped, since the other fingerprint's query finds those pairs.
        """
        query_paths = self.paths(queries)
        rings = np.arange(RINGS, dtype=np.int8)
        stack = [
            (
                0,
                np.arange(len(queries)),
                np.zeros_like(query_paths),
                np.zeros(len(queries), np.int8),
            )
        ]
        while stack:
            level, query_idx, node, lower_bound = stack.pop()
            span = RINGS ** (LEVELS - level)
            start = np.searchsorted(paths, node * span)
            stop = np.searchsorted(paths, (node + 1) * span)
            is_leaf = (stop - start <= leaf_size) | (level == LEVELS)
            yield query_idx[is_leaf], start[is_leaf], stop[is_leaf]
            if is_leaf.all():
                continue

            query_idx = query_idx[~is_leaf]
            node = node[~is_leaf]
            lower_bound = lower_bound[~is_leaf]
            child_bounds = lower_bound[:, None] + np.abs(
                self.distances(queries[query_idx], node, level)[:, None] - rings
            )
            children = node[:, None] * RINGS + rings
            reachable = child_bounds <= (
                self.own_radius if level < self.own_levels else self.radius
            )
            reachable &= children >= query_paths[query_idx, None] // (span // RINGS)
            frontier = (
                query_idx[np.nonzero(reachable)[0]],
                children[reachable],
                child_bounds[reachable],
            )
            for offset in range(0, len(frontier[0]), BATCH_SIZE):
                stack.append(
                    (
                        level + 1,
                        *(values[offset : offset + BATCH_SIZE] for values in frontier),
                    )
                )

    def spanning_links(
        self, fingerprints: np.ndarray, is_resident: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return at most one link per fingerprint, connecting all close pairs with a member indexed in this shard."""
        resident_idx = np.flatnonzero(is_resident)
        paths = self.paths(fingerprints[resident_idx])
        resident_idx = resident_idx[np.argsort(paths)]
        roots = np.arange(len(fingerprints))
        for query_idx, start, stop in self.descend(
            fingerprints, np.sort(paths), LEAF_SIZE
        ):
            for batch_start, batch_stop in split_by_weight(stop - start, BATCH_SIZE):
                leaf_idx, path_idx = expand_ranges(
                    start[batch_start:batch_stop],
                    (stop - start)[batch_start:batch_stop],
                )
                left = query_idx[batch_start + leaf_idx]
                right = resident_idx[path_idx]
                within_radius = (
                    np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                    <= self.radius
                )
                roots = union_components(
                    roots, left[within_radius], right[within_radius]
                )
        has_parent = roots != np.arange(len(roots))
        return fingerprints[has_parent], fingerprints[roots[has_parent]]


def build_forest(radius: int) -> list[VantageTree]:
    """Build trees whose ``own_radius + 1`` values sum to more than ``radius``, so no close pair is missed."""
    if not 0 <= radius < 64:
        raise ValueError("The distance must be between 0 and 63 bits.")
    num_trees = radius // 2 + 1
    segments = pairwise(LEVELS * index // num_trees for index in range(num_trees + 1))
    segment_radii = [radius % 2] + [1] * (num_trees - 1)
    return [
        VantageTree(start, stop - start, segment_radius, radius)
        for (start, stop), segment_radius in zip(segments, segment_radii)
    ]


def link_within_radius(
    fingerprints: DataFrame, radius: int, shard_size: int | None = None
) -> DataFrame:
    """Return links ``(a, b)`` with the same connected components as the graph of all pairs within ``radius``.

    ``fingerprints`` must be distinct and materialized. Shard boundaries are quantiles of the paths, so dense clusters
    of fingerprints do not cause skew.
    """
    trees = build_forest(radius)
    fingerprints = fingerprints.toDF("fingerprint")
    total = fingerprints.count()
    shard_size = shard_size or int(
        np.clip(
            total // get_shuffle_partitions(fingerprints.sparkSession), *SHARD_SIZES
        )
    )
    boundaries = _compute_shard_boundaries(fingerprints, trees, -(-total // shard_size))

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for tree_idx, (tree, splits) in enumerate(zip(trees, boundaries)):
                subtrees = tree.descend(values.view(np.uint64), splits, 0)
                route_keys = np.unique(
                    np.concatenate(
                        [
                            shard * len(values) + query_idx
                            for query_idx, shard, _ in subtrees
                        ]
                    )
                )
                shard, query_idx = np.divmod(route_keys, len(values))
                is_resident = (
                    np.searchsorted(splits, tree.paths(values.view(np.uint64)))[
                        query_idx
                    ]
                    == shard
                )
                columns = [
                    np.full(len(shard), tree_idx),
                    shard,
                    values[query_idx],
                    is_resident,
                ]
                yield pa.record_batch(
                    columns, ["tree", "shard", "fingerprint", "resident"]
                )

    def search_shard(shard: pa.Table) -> pa.Table:
        tree = trees[shard["tree"][0].as_py()]
        a, b = tree.spanning_links(
            shard["fingerprint"].to_numpy().view(np.uint64),
            shard["resident"].to_numpy(),
        )
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = fingerprints.mapInArrow(
        route_to_shards, "tree long, shard long, fingerprint long, resident boolean"
    )
    return routed.groupBy("tree", "shard").applyInArrow(search_shard, "a long, b long")


def _compute_shard_boundaries(
    fingerprints: DataFrame, trees: list[VantageTree], num_shards: int
) -> list[np.ndarray]:
    """Return each tree's split points: the inclusive upper bound on the paths of every shard except the last."""
    if num_shards <= 1:
        return [np.zeros(0, np.int64) for _ in trees]

    @arrow_udf("long")
    def compute_path(values: pa.Array, tree_idx: pa.Array) -> pa.Array:
        return pa.array(
            trees[tree_idx[0].as_py()].paths(values.to_numpy().view(np.uint64))
        )

    paths = fingerprints.select(
        [
            compute_path("fingerprint", lit(n)).alias(f"path_{n}")
            for n in range(len(trees))
        ]
    )
    quantiles = paths.approxQuantile(
        paths.columns, [i / num_shards for i in range(1, num_shards)], 0.2 / num_shards
    )
    return [np.unique(np.array(splits, np.int64)) for splits in quantiles]
