"""Product ratings adjusted for author bias and small sample sizes.

A rating is modelled as ``mean + product effect + author effect``, fitted by ridge regression. Given the product
effects, each author's effect has a closed form, which leaves a linear system in the product effects alone. It is
solved by preconditioned conjugate gradients. Alternating least squares would stall on the most important case: one
author rating the same product many times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, try_divide

from starsift.operators.joins import JoinWith, repeated_lookup
from starsift.scratch import drop_materialized, materialize

PENALTY = 10.0
TOLERANCE = 5e-4
MAX_STEPS = 500


def adjusted_ratings(
    reviews: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return ``(asin, ratings, overall_mean, adjusted_rating)``, within a relative ``tolerance`` of the exact fit."""
    valid_reviews = reviews.dropna(subset=["asin", "reviewerID", "overall"])
    pairs = materialize(
        valid_reviews.groupBy("asin", "reviewerID").agg(
            count("*").alias("n"), F.sum("overall").alias("stars")
        ),
        "ratings",
    )
    mean = pairs.agg(try_divide(F.sum("stars"), F.sum("n"))).first()[0] or 0.0
    with (
        repeated_lookup(pairs, "asin", ["reviewerID"]) as join_on_product,
        repeated_lookup(pairs, "reviewerID", ["asin"]) as join_on_author,
    ):
        checkpoint = materialize(
            _initial_state(pairs, join_on_author, mean, penalty), "effects"
        )
        state = checkpoint.withColumns(
            {"effect": lit(0.0), "direction": _preconditioned("residual")}
        )
        for _ in range(MAX_STEPS):
            state = materialize(
                _with_matrix_product(state, join_on_product, join_on_author, penalty),
                "effects",
            )
            drop_materialized(checkpoint)
            checkpoint = state
            stats = state.agg(*_step_aggregates(mean)).first()
            if (stats.error or 0.0) <= tolerance:
                adjusted = (mean + col("effect")).alias("adjusted_rating")
                return state.select("asin", "ratings", "overall_mean", adjusted)
            state = _conjugate_gradient_step(state, stats)
    raise RuntimeError(
        f"The effects did not settle in {MAX_STEPS} steps; use a larger penalty or tolerance."
    )


def _conjugate_gradient_step(state: DataFrame, stats: Row) -> DataFrame:
    """Update the effects by the optimal step along ``direction``, then update the residual and search direction."""
    alpha = stats.rr / stats.pq
    # The next residual norm is derived from the current aggregates, so each iteration needs only one pass.
    beta = max(1 - (2 * alpha * stats.rq - alpha * alpha * stats.qq) / stats.rr, 0.0)
    return (
        state.withColumn("effect", col("effect") + alpha * col("direction"))
        .withColumn("residual", col("residual") - alpha * col("response"))
        .withColumn("direction", _preconditioned("residual") + beta * col("direction"))
    )


def _initial_state(
    pairs: DataFrame, join_on_author: JoinWith, mean: float, penalty: float
) -> DataFrame:
    """Compute each product's residual at zero effect, and its diagonal entry and row sum in the system matrix."""
    n = col("n")
    deviation = col("stars") - mean * col("n")
    authors = pairs.groupBy("reviewerID").agg(
        (F.sum(n) + penalty).alias("mass"), F.sum(deviation).alias("author_excess")
    )
    weight = n / col("mass")
    return (
        join_on_author(authors)
        .groupBy("asin")
        .agg(
            F.sum(n).alias("ratings"),
            (F.sum("stars") / F.sum(n)).alias("overall_mean"),
            F.sum(deviation - weight * col("author_excess")).alias("residual"),
            (penalty + F.sum(n - weight * n)).alias("diagonal"),
            (penalty + F.sum(weight * penalty)).alias("row_sum"),
        )
    )


def _with_matrix_product(
    state: DataFrame,
    join_on_product: JoinWith,
    join_on_author: JoinWith,
    penalty: float,
) -> DataFrame:
    """Add ``response``, the system matrix times ``direction``, by aggregating per author and then per product."""
    n = col("n")
    by_author = join_on_product(state.select("asin", "direction")).groupBy("reviewerID")
    author_shifts = by_author.agg(
        (F.sum(n * col("direction")) / (F.sum(n) + penalty)).alias("shift")
    )
    corrections = (
        join_on_author(author_shifts)
        .groupBy("asin")
        .agg(F.sum(n * col("shift")).alias("returned"))
    )
    response = (col("ratings") + penalty) * col("direction") - col("returned")
    return (
        corrections.join(state, "asin")
        .withColumn("response", response)
        .drop("returned")
    )


def _step_aggregates(mean: float) -> list[Column]:
    """Return inner products of residual (r), direction (p) and response (q), and a bound on relative rating error.

    The matrix is diagonally dominant with non-positive off-diagonal entries, so the error in any effect is at most
    the maximum ratio of absolute residual to row sum.
    """
    residual = col("residual")
    response = col("response")
    min_rating = greatest(F.min(F.abs(mean + col("effect"))), lit(1e-6))
    return [
        F.sum(residual * _preconditioned("residual")).alias("rr"),
        F.sum(response * _preconditioned("residual")).alias("rq"),
        F.sum(response * _preconditioned("response")).alias("qq"),
        F.sum(response * col("direction")).alias("pq"),
        (F.max(F.abs(residual) / col("row_sum")) / min_rating).alias("error"),
    ]


def _preconditioned(column: str) -> Column:
    return col(column) / col("diagonal")
