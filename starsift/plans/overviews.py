"""Scorecards and rollups by product, brand, reviewer, category and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.analysis import scorecards
from starsift.analysis.totals import compute_polarity_totals
from starsift.functions.reviews import NEUTRAL_RATING
from starsift.plans.inputs import Inputs
from starsift.sources.database import Source


def review_polarity_counts(
    spark: SparkSession, source: Source, neutral: float = NEUTRAL_RATING
) -> DataFrame:
    """Count positive, negative, neutral and unrated reviews per product."""
    return compute_polarity_totals(
        Inputs(spark, source).reviews().dropna(subset="asin"), neutral
    ).drop("reviews_count_product")


def product_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each catalogue product's price, sales rank, review count, rating, helpful votes and review dates."""
    inputs = Inputs(spark, source)
    return scorecards.build_product_scorecard(inputs.reviews(), inputs.catalog())


def brand_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each brand's metrics from all four brand reports, along with its most-reviewed product."""
    return Inputs(spark, source).brand_totals()


def reviewer_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reviewer's review count, distinct product and brand counts, mean rating and helpfulness."""
    inputs = Inputs(spark, source)
    return scorecards.build_reviewer_scorecard(
        inputs.reviews(), inputs.product_brands()
    )


def approx_brand_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Return the approximate count of distinct reviewers per brand."""
    inputs = Inputs(spark, source)
    return scorecards.estimate_brand_reach(inputs.reviews(), inputs.product_brands())


def imputation_effect_by_brand(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each brand's best-seller position when missing sales ranks are imputed versus dropped."""
    return scorecards.compute_imputation_effect_by_brand(
        Inputs(spark, source).products()
    )


def category_best_sellers(
    spark: SparkSession, source: Source, n: int = 100
) -> DataFrame:
    """Return the best-selling products per sales-rank category, with their review count and mean rating."""
    inputs = Inputs(spark, source)
    return scorecards.get_category_best_sellers(
        inputs.products(), inputs.product_totals(), n
    )


def category_rating_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up product count, review count and mean rating to every level of the category hierarchy."""
    inputs = Inputs(spark, source)
    return scorecards.roll_up_category_ratings(
        inputs.products(), inputs.product_totals()
    )


def monthly_review_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate review volume, ratings and helpfulness by month."""
    return scorecards.compute_monthly_trend(Inputs(spark, source).reviews())


def product_rating_drops(
    spark: SparkSession, source: Source, days: int = 30
) -> DataFrame:
    """Find the time window where each product's ratings fell furthest below its mean, e.g. after a faulty batch."""
    return scorecards.find_rating_drops(Inputs(spark, source).reviews(), days)
