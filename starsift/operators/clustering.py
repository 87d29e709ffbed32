"""Min-max scaling and reproducible k-means."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    lit,
    nanvl,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from starsift.functions.columns import array_literal
from starsift.operators.sampling import repartition_deterministically
from starsift.session import run_concurrently

MAX_ITERATIONS = 500
CONVERGENCE_TOLERANCE = 1e-5
MAX_FAILED_STARTS = 10

Center = tuple[float, ...]


def minmax_scale(df: DataFrame, scaled_names: Mapping[str, str]) -> DataFrame:
    """Add a copy of each column scaled to [0, 1], named according to ``scaled_names``. Constant columns scale to 0."""
    bound_exprs = [
        agg_func(name).alias(f"{agg_func.__name__}_{name}")
        for name in scaled_names
        for agg_func in (F.min, F.max)
    ]
    bounds = df.agg(struct(*bound_exprs)).scalar()
    scaled = {}
    for name, scaled_name in scaled_names.items():
        low = col(f"_extremes.min_{name}")
        high = col(f"_extremes.max_{name}")
        scaled[scaled_name] = when(high == low, 0.0).otherwise(
            try_divide(col(name) - low, high - low)
        )
    return df.withColumn("_extremes", bounds).withColumns(scaled).drop("_extremes")


@dataclass(frozen=True)
class Clustering:
    """A k-means result. Centres are sorted by descending coordinates, and a cluster's ID is its centre's index."""

    columns: Sequence[str]
    centers: list[Center]
    sizes: list[int]
    cost: float

    def nearest(self) -> Column:
        """Return the ID of the cluster whose centre is closest to each row."""
        return _argmin(_squared_distances(_feature_array(self.columns), self.centers))


def fit_kmeans(
    points: DataFrame,
    key: str,
    columns: Sequence[str],
    k_values: Sequence[int],
    seed: int,
    starts: int = 1,
) -> list[Clustering]:
    """Fit one clustering per ``k``. A result has fewer than ``k`` clusters only if there are fewer distinct points.

    The points are repartitioned once by their unique ``key`` and shared by all fits, which run concurrently. K-means
    finds only a local optimum; with several ``starts``, the one with the lowest cost is kept.
    """
    training = repartition_deterministically(points, [key], points.count()).select(
        _feature_array(columns).alias("point")
    )
    training.persist()
    try:
        distinct_points = [
            tuple(row.point)
            for row in training.distinct().limit(max(k_values) + 1).collect()
        ]

        def fit(k: int) -> Clustering:
            if len(distinct_points) <= k:
                return _evaluate_clustering(training, columns, distinct_points)
            return min(
                islice(_fit_complete_clusterings(training, columns, k, seed), starts),
                key=lambda clustering: clustering.cost,
            )

        return run_concurrently(points.sparkSession, fit, k_values)
    finally:
        training.unpersist()


def fit_until_converged(kmeans: KMeans, vectors: DataFrame) -> KMeansModel:
    """Fit k-means until the centres converge. Raise ``RuntimeError`` if it reaches ``MAX_ITERATIONS``."""
    model = kmeans.setTol(CONVERGENCE_TOLERANCE).setMaxIter(MAX_ITERATIONS).fit(vectors)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(
            f"K-means did not settle in {MAX_ITERATIONS} iterations; try another seed."
        )
    return model


def _fit_complete_clusterings(
    training: DataFrame, columns: Sequence[str], k: int, seed: int
) -> Iterator[Clustering]:
    """Yield clusterings with ``k`` non-empty clusters from successive seeds, increasing ``initSteps`` on failure."""
    vectors = training.select(array_to_vector(col("point")).alias("features"))
    failures = 0
    while failures < MAX_FAILED_STARTS:
        model = fit_until_converged(
            KMeans(k=k, seed=seed, initSteps=2 + failures * k), vectors
        )
        centers = [tuple(center.tolist()) for center in model.clusterCenters()]
        clustering = _evaluate_clustering(training, columns, centers)
        if len(centers) == k and all(clustering.sizes):
            yield clustering
        else:
            failures += 1
        seed += 1
    raise RuntimeError(
        f"{MAX_FAILED_STARTS} starts gave fewer than {k} non-empty clusters."
    )


def _evaluate_clustering(
    training: DataFrame, columns: Sequence[str], centers: Sequence[Center]
) -> Clustering:
    centers = sorted(centers, reverse=True)
    distances = training.select(
        _squared_distances(col("point"), centers).alias("distances")
    )
    clusters = distances.groupBy(_argmin(col("distances")).alias("cluster")).agg(
        count("*").alias("size"), F.sum(array_min("distances")).alias("cost")
    )
    stats = {row.cluster: row for row in clusters.collect()}
    sizes = [
        stats[cluster_id].size if cluster_id in stats else 0
        for cluster_id in range(len(centers))
    ]
    return Clustering(
        columns, centers, sizes, math.fsum(row.cost for row in stats.values())
    )


def _feature_array(columns: Sequence[str]) -> Column:
    # Treat null and NaN features as 0, the value that constant features are scaled to.
    return array(
        *[
            nanvl(coalesce(col(name).cast("double"), lit(0.0)), lit(0.0))
            for name in columns
        ]
    )


def _squared_distances(point: Column, centers: Sequence[Center]) -> Column:
    def squared_distance(center: Column) -> Column:
        squared_diffs = zip_with(point, center, lambda a, b: (a - b) * (a - b))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(array_literal(centers, "array<double>"), squared_distance)


def _argmin(values: Column) -> Column:
    return (array_position(values, array_min(values)) - 1).cast("int")
