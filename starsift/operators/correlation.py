"""Single-pass Pearson correlations for a whole table, per group or over a stream."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    get,
    posexplode_outer,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from starsift.frames import create_literal_df
from starsift.functions.columns import array_literal

Pair = tuple[str, str]


def pearson(x: str, y: str) -> Column:
    """Return an aggregate expression for the correlation of two non-null columns; null if either is constant.

    The built-in ``corr`` raises on a constant column in ANSI mode. Constant columns are detected by comparing min
    and max, because floating-point error from merging partial moments can leave their variance slightly above zero.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        both_vary,
        when(F.abs(coefficient) > 1, signum(coefficient)).otherwise(coefficient),
    )


def pair_correlations(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Return ``(feature_a, feature_b, coefficient, observations)`` for each pair of non-null columns.

    Each row is exploded into one row per pair, then aggregated by pair. One small aggregate compiles well, whereas
    one aggregate per pair would exceed codegen limits. With partial aggregation, a task shuffles only one row per pair.
    """
    xs, ys = map(_to_double_array, zip(*pairs))
    exploded = df.select(xs.alias("xs"), ys.alias("ys")).select(
        posexplode_outer("xs").alias("pair", "x"), "ys"
    )
    points = exploded.select("pair", "x", get("ys", "pair").alias("y"))
    if not df.isStreaming:
        # Add a null placeholder row per pair so that every pair appears in the result even if the input is empty.
        placeholders = df.sparkSession.range(0, len(pairs), 1, 1).select(
            col("id").cast("int").alias("pair")
        )
        points = points.unionByName(placeholders, allowMissingColumns=True)
    pair_stats = points.groupBy("pair").agg(
        pearson("x", "y").alias("coefficient"), count("x").alias("observations")
    )
    feature_a, feature_b = (
        get(array_literal(names, "string"), "pair") for names in zip(*pairs)
    )
    return pair_stats.select(
        feature_a.alias("feature_a"),
        feature_b.alias("feature_b"),
        "coefficient",
        "observations",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation matrix as ``(feature_a, feature_b, coefficient)``; null where a column is constant.

    Each column is paired with itself and the next ``len(columns) // 2`` columns, wrapping around, which covers every
    pair. These covariances are computed in one pass, one row per column, and the matrix is assembled on the driver.
    """
    num_cols = len(columns)
    offsets = range(len(columns) // 2 + 1)
    vectors = df.select(_to_double_array(columns).alias("values"))
    paired_cols = {
        f"y{offset}": get("values", (col("column") + offset) % num_cols)
        for offset in offsets
    }
    exploded = vectors.select(
        "values", posexplode_outer("values").alias("column", "x")
    ).withColumns(paired_cols)
    moments = exploded.groupBy("column").agg(
        F.min("x") < F.max("x"), *[covar_pop("x", f"y{i}") for i in offsets]
    )

    stddevs, covariances = {}, {}
    for a, has_variance, *cov_by_offset in moments.collect():
        stddevs[a] = math.sqrt(cov_by_offset[0]) if has_variance else 0.0
        covariances.update(
            {
                frozenset((a, (a + offset) % num_cols)): cov_by_offset[offset]
                for offset in offsets
            }
        )

    def compute_coefficient(a: int, b: int) -> float | None:
        denominator = stddevs.get(a, 0.0) * stddevs.get(b, 0.0)
        if not denominator:
            return None
        return (
            1.0
            if a == b
            else min(max(covariances[frozenset((a, b))] / denominator, -1.0), 1.0)
        )

    rows = [
        (columns[a], columns[b], compute_coefficient(a, b))
        for a in range(num_cols)
        for b in range(num_cols)
    ]
    return create_literal_df(
        df.sparkSession, rows, "feature_a string, feature_b string, coefficient double"
    )


def _to_double_array(columns: Sequence[str]) -> Column:
    return array(*[col(name).cast("double") for name in columns])
