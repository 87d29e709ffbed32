"""PageRank computed with iterative joins."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from starsift.operators.joins import partitioned_once
from starsift.scratch import drop_materialized, materialize

STEPS_PER_CHECKPOINT = 6
MAX_CHECKPOINTS = 200


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``(node, in_links, score)``, with scores that sum to 1 and have a relative error within ``tolerance``.

    ``edges`` holds distinct ``(source, target, share)`` rows between ``nodes``. Each source's shares must sum to 1.

    Dangling nodes distribute their score uniformly, just as teleportation does. That only rescales the solution, so
    their contribution is ignored while iterating and the scores are normalised once at the end. Each iteration is then
    one join and one sum, with no global total, and map-side aggregation avoids skew on high in-degree nodes.
    """
    if not 0 < damping < 1:
        raise ValueError(
            f"The damping factor must lie strictly between 0 and 1, got {damping}."
        )
    with partitioned_once(edges, "source") as out_edges:
        weights = _iterate_to_convergence(
            out_edges, damping, tolerance / _error_bound_factor(nodes.count(), damping)
        )
    total = nodes.agg(count("*")).scalar() + coalesce(
        weights.agg(F.sum(col("weight") - 1)).scalar(), lit(0)
    )
    weighted_nodes = nodes.join(weights, "node", "left").fillna(
        {"in_links": 0, "weight": 1.0}
    )
    return weighted_nodes.select(
        "node", "in_links", (col("weight") / total).alias("score")
    )


def _iterate_to_convergence(
    edges: DataFrame, damping: float, max_change: float
) -> DataFrame:
    """Iterate until no weight grows by more than a relative ``max_change`` in the iteration before a checkpoint."""
    weights = None
    for _ in range(MAX_CHECKPOINTS):
        previous_checkpoint = weights
        for _ in range(STEPS_PER_CHECKPOINT):
            weights = _step(edges, weights, damping)
        weights = materialize(weights, "pagerank")
        if previous_checkpoint is not None:
            drop_materialized(previous_checkpoint)
        if weights.filter(
            col("weight") - col("previous") > max_change * col("weight")
        ).isEmpty():
            return weights
    raise RuntimeError(
        "PageRank did not converge; use a lower damping factor or a wider tolerance."
    )


def _step(edges: DataFrame, weights: DataFrame | None, damping: float) -> DataFrame:
    """Compute the next ``weight`` of each node with incoming edges. All other nodes implicitly have weight 1.

    ``previous`` is the same sum lagged by one iteration, which gives the latest change without another join.
    """
    weight = 1 + damping * F.sum("share")
    previous = lit(1.0)
    if weights is not None:
        source_weights = weights.select(
            col("node").alias("source"), "weight", "previous"
        )
        # A sort-merge join reuses the partitioning of both sides, leaving one shuffle per iteration.
        edges = edges.join(source_weights.hint("merge"), "source", "left").fillna(
            1.0, ["weight", "previous"]
        )
        weight, previous = (
            1 + damping * F.sum(col("share") * col(name))
            for name in ("weight", "previous")
        )
    in_edges = edges.groupBy(col("target").alias("node"))
    return in_edges.agg(
        count("*").alias("in_links"), weight.alias("weight"), previous.alias("previous")
    )


def _error_bound_factor(num_nodes: int, damping: float) -> float:
    """Return a bound on a weight's remaining error, as a multiple of its latest relative change.

    The remaining error is the latest change propagated along paths of every length, once per edge of the path. Paths
    of length ``t`` contribute at most ``num_nodes * damping ** t`` to a node, which bounds their mean length.
    """
    return math.log(max(num_nodes, 1)) / -math.log(damping) + 1 / (1 - damping)
