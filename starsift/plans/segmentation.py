"""Revenue scoring and k-means segmentation for the most-reviewed products or the whole catalogue.

Clustering jobs take a ``seed`` and a number of random initialisations (``starts``), and keep the lowest-cost result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.analysis import segments
from starsift.analysis.segments import SEED, NUM_SEGMENTS, NUM_TOP_PRODUCTS
from starsift.plans.inputs import Inputs
from starsift.sources.database import Source


def top_product_revenue(
    spark: SparkSession, source: Source, n: int = NUM_TOP_PRODUCTS
) -> DataFrame:
    """Compute revenue scores (price decayed by sales rank) for the most-reviewed products."""
    scored_df = Inputs(spark, source).scored_products(n)
    return scored_df.select(
        "asin", "reviews_count_product", "price", "sales_rank", "revenue"
    )


def top_product_features(
    spark: SparkSession, source: Source, n: int = NUM_TOP_PRODUCTS
) -> DataFrame:
    """Return raw and scaled revenue scores and positive and negative review counts for the most-reviewed products."""
    return segments.build_scaled_features(Inputs(spark, source).scored_products(n))


def top_product_segments(
    spark: SparkSession,
    source: Source,
    n: int = NUM_TOP_PRODUCTS,
    k: int = NUM_SEGMENTS,
    seed: int = SEED,
    starts: int = 1,
) -> DataFrame:
    """Cluster the most-reviewed products into ``k`` segments."""
    return segments.assign_segments(
        top_product_features(spark, source, n), k, seed, starts
    )


def catalog_revenue_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all products by revenue score (price decayed by sales rank)."""
    return segments.rank_by_revenue(Inputs(spark, source).numeric_catalog())


def catalog_segments(
    spark: SparkSession,
    source: Source,
    k: int = NUM_SEGMENTS,
    seed: int = SEED,
    starts: int = 1,
) -> DataFrame:
    """Cluster all products with both positive and negative reviews into ``k`` segments."""
    scaled_df = segments.build_scaled_features(
        Inputs(spark, source).scored_products(None)
    )
    return segments.assign_segments(scaled_df, k, seed, starts)


def segment_count_sweep(
    spark: SparkSession,
    source: Source,
    min_k: int = 2,
    max_k: int = 10,
    seed: int = SEED,
    starts: int = 1,
) -> DataFrame:
    """Cluster the whole catalogue for each ``k`` in a range and return centroids and costs to help select ``k``."""
    scaled_df = segments.build_scaled_features(
        Inputs(spark, source).scored_products(None)
    )
    return segments.sweep_segment_counts(
        scaled_df, range(min_k, max_k + 1), seed, starts
    )


def segment_profiles(
    spark: SparkSession,
    source: Source,
    k: int = NUM_SEGMENTS,
    seed: int = SEED,
    starts: int = 1,
) -> DataFrame:
    """Return the size, mean price, sales rank, revenue score and review counts of each catalogue segment."""
    scored_df = Inputs(spark, source).scored_products(None)
    assignments_df = segments.assign_segments(
        segments.build_scaled_features(scored_df), k, seed, starts
    )
    return segments.profile_segments(assignments_df, scored_df)


def products_to_improve(
    spark: SparkSession, source: Source, n: int = NUM_TOP_PRODUCTS
) -> DataFrame:
    """Find products with a high revenue score and many negative reviews to prioritise for complaint analysis."""
    return segments.find_improvement_candidates(
        Inputs(spark, source).scored_products(None), n
    )
