"""Product, reviewer and brand aggregates, from which all rankings and scorecards are derived.

Reviews are always aggregated by product before the catalog join to avoid skew: even a product with a third of all
reviews contributes only one row per task. Spark prunes any metrics and source columns that the caller does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    min_by,
    struct,
    try_divide,
    when,
)

from starsift.analysis.prepare import CleaningProfile, has_brand, review_helpful_rate
from starsift.functions.numbers import known
from starsift.functions.reviews import NEUTRAL_RATING, helpful_pos, is_bad, is_good
from starsift.operators.aggregates import nonzero_sum, sum_or_zero, weighted_mean


def product_totals(reviews: DataFrame) -> DataFrame:
    """Return the review count and the count, sum and mean of non-missing ratings per ``asin`` (including null)."""
    rating = known("overall")
    totals = reviews.groupBy("asin").agg(
        count("*").alias("reviews_count_product"),
        count(rating).alias("ratings"),
        F.sum(rating).alias("rating_sum"),
    )
    return totals.withColumn(
        "overall_mean_product", try_divide("rating_sum", "ratings")
    )


def compute_polarity_totals(
    reviews: DataFrame, neutral_rating: float = NEUTRAL_RATING
) -> DataFrame:
    """Count total, good, bad, neutral and unrated reviews per ``asin`` (including null)."""
    return reviews.groupBy("asin").agg(
        count("*").alias("reviews_count_product"),
        count_if(is_good(neutral_rating)).alias("good_reviews"),
        count_if(is_bad(neutral_rating)).alias("bad_reviews"),
        count_if(col("overall") == neutral_rating).alias("neutral_reviews"),
        count_if(known("overall").isNull()).alias("unrated_reviews"),
    )


def reviewer_totals(
    reviews: DataFrame, profile: CleaningProfile = CleaningProfile.IMPUTED
) -> DataFrame:
    """Return review count, mean helpfulness and helpful votes (null if none) per ``reviewerID`` (including null)."""
    return reviews.groupBy("reviewerID").agg(
        count("*").alias("reviews_count_reviewer"),
        avg(review_helpful_rate(profile)).alias("helpful_rate_mean"),
        nonzero_sum(helpful_pos()).alias("helpful_pos_sum"),
    )


def brand_totals(
    products: DataFrame,
    catalog: DataFrame,
    profile: CleaningProfile = CleaningProfile.IMPUTED,
) -> DataFrame:
    """Aggregate :func:`product_totals` and a cleaned catalog by valid brand, including brands without reviews.

    ``price_mean`` is weighted by review count; ``sales_rank_mean`` is unweighted. ``top_asin`` is the brand's most
    reviewed product.
    """
    review_count = col("reviews_count_product")
    branded_products = catalog.filter(has_brand(profile)).join(products, "asin", "left")
    return branded_products.groupBy("brand").agg(
        count("*").alias("products"),
        avg("sales_rank").alias("sales_rank_mean"),
        sum_or_zero(review_count).alias("reviews_count_brand"),
        try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("overall_mean_brand"),
        weighted_mean("price", review_count).alias("price_mean"),
        min_by("asin", when(review_count > 0, struct(-review_count, "asin"))).alias(
            "top_asin"
        ),
    )


def compute_brand_mean_ranks(
    catalog: DataFrame, profile: CleaningProfile = CleaningProfile.IMPUTED
) -> DataFrame:
    """Compute only the ``sales_rank_mean`` metric of :func:`brand_totals`, without reading reviews."""
    return (
        catalog.filter(has_brand(profile))
        .groupBy("brand")
        .agg(avg("sales_rank").alias("sales_rank_mean"))
    )
