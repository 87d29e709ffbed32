"""Distributions and correlations of the nine review and product features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.analysis import features
from starsift.analysis.features import FEATURES, KEY_PAIRS
from starsift.operators import correlation, distributions
from starsift.operators.correlation import Pair
from starsift.operators.ranks import approximate_ranks
from starsift.plans.inputs import Inputs
from starsift.sources.database import Source

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def review_feature_table(spark: SparkSession, source: Source) -> DataFrame:
    """Return the nine numeric features for each review, excluding reviews with missing features."""
    return Inputs(spark, source).features().rows()


def pair_correlations(
    spark: SparkSession, source: Source, pairs: str | Sequence[Pair] = KEY_PAIRS
) -> DataFrame:
    """Compute Pearson correlations for feature pairs, defaulting to the eight in ``KEY_PAIRS``.

    ``pairs`` also accepts a string such as ``price:overall,sales_rank:overall``.
    """
    if isinstance(pairs, str):
        pairs = [
            tuple(name.strip() for name in pair.split(":")) for pair in pairs.split(",")
        ]
    if not pairs or any(
        len(pair) != 2 or not set(pair) <= set(FEATURES) for pair in pairs
    ):
        raise ValueError(
            f"Name one or more pairs of the features {', '.join(FEATURES)}."
        )
    return correlation.pair_correlations(review_feature_table(spark, source), pairs)


def pearson_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Pearson correlation matrix of all features."""
    return correlation.correlation_matrix(review_feature_table(spark, source), FEATURES)


def spearman_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact Spearman rank correlation matrix of all features."""
    return features.spearman_matrix(Inputs(spark, source).features())


def approx_spearman_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate the Spearman matrix to two decimal places, using quantile sketches to avoid a sort."""
    ranks = approximate_ranks(
        Inputs(spark, source).features().stored_values(), FEATURES
    )
    return correlation.correlation_matrix(ranks, FEATURES)


def feature_histograms(
    spark: SparkSession, source: Source, bins: int = 10
) -> DataFrame:
    """Compute a histogram of each feature for the diagonal of a pair plot."""
    feature_table = Inputs(spark, source).features(with_ranges=True)
    return distributions.histograms(feature_table.rows(), feature_table.ranges(), bins)


def feature_pair_density(
    spark: SparkSession, source: Source, bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram of each feature pair for a pair plot over all reviews."""
    feature_table = Inputs(spark, source).features(with_ranges=True)
    return distributions.pair_density(
        feature_table.rows(), feature_table.ranges(), bins
    )


def approx_feature_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quantiles of each feature at ``PERCENTILES``."""
    return distributions.approximate_quantiles(
        review_feature_table(spark, source), FEATURES, PERCENTILES
    )


def pair_plot_sample(spark: SparkSession, source: Source, n: int = 5_000) -> DataFrame:
    """Return a deterministic uniform sample of feature rows, small enough for a scatter plot."""
    return Inputs(spark, source).features().sample(n)


def brand_correlations(
    spark: SparkSession, source: Source, min_reviews: int = 30
) -> DataFrame:
    """Compute correlations between rating, helpfulness and review date within each brand."""
    inputs = Inputs(spark, source)
    return features.compute_brand_correlations(
        inputs.reviews(), inputs.product_brands(), min_reviews
    )


def brand_rating_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the proportion of rating variance explained by brand."""
    inputs = Inputs(spark, source)
    return features.compute_brand_rating_effect(
        inputs.reviews(), inputs.product_brands()
    )
