"""Scorecards for every product, reviewer, category and month, complementing the top-N reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    nullif,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from starsift.analysis.prepare import has_brand, join_reviews_with_products
from starsift.functions.catalog import category_nodes
from starsift.functions.dates import month_start, utc_day
from starsift.functions.numbers import rounded_sort_key, known
from starsift.functions.reviews import helpful_pos, helpful_rate
from starsift.operators.aggregates import mean_ignoring_missing, sum_or_zero
from starsift.operators.cleaning import fill_with_mean
from starsift.operators.joins import lookup_join
from starsift.operators.ranking import number_rows, top_k_per_group
from starsift.operators.terms import frequent_terms
from starsift.scratch import materialize
from starsift.session import get_shuffle_partitions

# Retaining 2^13 hashes gives a 1.1% standard error. Counts below that cardinality are exact.
REACH_SKETCH_LG_ENTRIES = 13

# Approximately the smallest fraction of reviews that a frequent-items sketch can resolve.
MIN_HOT_KEY_SHARE = 2e-5


def build_product_scorecard(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return review counts, mean rating, helpful votes and first/last review time per product in a cleaned catalog."""
    review_stats = reviews.groupBy("asin").agg(
        count("*").alias("review_count"),
        count_distinct("reviewerID").alias("reviewers"),
        mean_ignoring_missing("overall").alias("overall_mean"),
        F.sum(helpful_pos()).alias("helpful_pos_sum"),
        F.min("unixReviewTime").alias("first_review_time"),
        F.max("unixReviewTime").alias("last_review_time"),
    )
    scorecard = catalog.select("asin", "price", "sales_rank").join(
        review_stats, "asin", "left"
    )
    return scorecard.fillna(0, ["review_count", "reviewers", "helpful_pos_sum"])


def build_reviewer_scorecard(reviews: DataFrame, brands: DataFrame) -> DataFrame:
    """Return review count, distinct product and brand counts, mean rating and helpfulness per reviewer.

    ``brands`` has columns ``(asin, brand)``. After the join, a single shuffle sends each reviewer's rows to one task.
    Distributed distinct counts need extra shuffles, so they are used only for skewed reviewers with too many rows
    for one task.
    """
    metrics = {
        "rating": known("overall"),
        "rate": helpful_rate(),
        "helpful_pos": helpful_pos(),
    }
    identified_reviews = (
        reviews.dropna(subset="reviewerID")
        .withColumns(metrics)
        .select("_id", "reviewerID", "asin", *metrics)
    )
    reviews_with_brand = lookup_join(
        identified_reviews, brands, "asin", ["_id"], "left"
    )
    skewed_reviewers = broadcast(_find_skewed_reviewers(identified_reviews))
    scores = _score_with_windows(
        reviews_with_brand.join(skewed_reviewers, "reviewerID", "left_anti")
    )
    return scores.unionByName(
        _score_with_aggregation(
            reviews_with_brand.join(skewed_reviewers, "reviewerID", "left_semi")
        )
    )


def _find_skewed_reviewers(reviews: DataFrame) -> DataFrame:
    """Find all reviewers with at least one shuffle partition's share of the reviews.

    The result is approximate but excludes anyone below half that share, so it has at most twice as many rows as there
    are shuffle partitions.
    """
    min_share = max(1 / get_shuffle_partitions(reviews.sparkSession), MIN_HOT_KEY_SHARE)
    return materialize(
        frequent_terms(reviews, "reviewerID", min_share).select("reviewerID"),
        "prolific-authors",
    )


def _score_with_aggregation(reviews_with_brand: DataFrame) -> DataFrame:
    """Compute the reviewer scorecard with ``groupBy``, distributing each reviewer's distinct counts across tasks."""
    return reviews_with_brand.groupBy("reviewerID").agg(
        count("*").alias("reviews_count_reviewer"),
        count_distinct("asin").alias("products"),
        count_distinct("brand").alias("brands"),
        avg("rating").alias("overall_mean"),
        avg("rate").alias("helpful_rate_mean"),
        sum_or_zero("helpful_pos").alias("helpful_pos_sum"),
    )


def _score_with_windows(reviews_with_brand: DataFrame) -> DataFrame:
    """Compute the reviewer scorecard with window functions and a single sort.

    Each product has one brand, so the sort makes duplicates of both columns adjacent. Windows process one reviewer at
    a time, whereas an aggregation would hold state for all of a task's reviewers at once.
    """
    reviewer_window = Window.partitionBy("reviewerID")
    ordered_window = reviewer_window.orderBy("brand", "asin")
    first_occurrences = {
        name: nullif(name, lag(name).over(ordered_window)) for name in ("asin", "brand")
    }
    scores = reviews_with_brand.withColumns(
        {**first_occurrences, "place": row_number().over(ordered_window)}
    ).select(
        "place",
        "reviewerID",
        count("*").over(reviewer_window).alias("reviews_count_reviewer"),
        count("asin").over(reviewer_window).alias("products"),
        count("brand").over(reviewer_window).alias("brands"),
        avg("rating").over(reviewer_window).alias("overall_mean"),
        avg("rate").over(reviewer_window).alias("helpful_rate_mean"),
        coalesce(F.sum("helpful_pos").over(reviewer_window), lit(0)).alias(
            "helpful_pos_sum"
        ),
    )
    return scores.filter(col("place") == 1).drop("place")


def estimate_brand_reach(reviews: DataFrame, brands: DataFrame) -> DataFrame:
    """Return the exact review count and approximate distinct reviewer count per brand.

    The estimate uses a theta sketch, which retains the smallest hashes. It stays compact for the many small brands
    and is unaffected by row order or duplicates.
    """
    # The sketch ignores empty strings, so hash the IDs to count those reviewers too.
    reviewer_hash = when(col("reviewerID").isNotNull(), xxhash64("reviewerID")).alias(
        "author"
    )
    approx_reviewers = theta_sketch_estimate(
        theta_sketch_agg("author", REACH_SKETCH_LG_ENTRIES)
    )
    reviews_with_brand = join_reviews_with_products(
        reviews.select("_id", "asin", reviewer_hash), brands
    )
    return reviews_with_brand.groupBy("brand").agg(
        count("*").alias("reviews_count_brand"), approx_reviewers.alias("reviewers")
    )


def compute_imputation_effect_by_brand(products: DataFrame) -> DataFrame:
    """Compare each brand's mean sales rank and ranking position with missing ranks dropped versus mean-imputed."""
    with_imputed_rank = fill_with_mean(
        products.select("brand", "sales_rank", col("sales_rank").alias("filled")),
        ["filled"],
    )
    brands = (
        with_imputed_rank.filter(has_brand())
        .groupBy("brand")
        .agg(
            count("*").alias("products"),
            count_if(isnull("sales_rank")).alias("missing_ranks"),
            avg("sales_rank").alias("known_mean"),
            avg("filled").alias("filled_mean"),
        )
    )
    for mean_col, rank_col in (
        ("known_mean", "known_place"),
        ("filled_mean", "filled_place"),
    ):
        ranked = number_rows(
            brands, [rounded_sort_key(mean_col).asc_nulls_last(), "brand"], rank_col
        )
        brands = ranked.withColumn(rank_col, when(isnotnull(mean_col), col(rank_col)))
    return brands


def get_category_best_sellers(
    products: DataFrame, totals: DataFrame, n: int = 100
) -> DataFrame:
    """Return the top ``n`` products in each sales-rank category, with their review count and mean rating."""
    category_ranks = products.select(
        "asin", explode("salesRank").alias("category", "sales_rank")
    ).dropna(subset="sales_rank")
    best_sellers = top_k_per_group(
        category_ranks, ["category"], ["sales_rank", "asin"], n
    )
    return best_sellers.join(totals, "asin", "left").select(
        *best_sellers.columns,
        coalesce("reviews_count_product", lit(0)).alias("review_count"),
        col("overall_mean_product").alias("overall_mean"),
    )


def roll_up_category_ratings(products: DataFrame, totals: DataFrame) -> DataFrame:
    """Return product count, review count and mean rating per category tree node. A product counts once per node."""
    products_with_totals = products.select("asin", "categories").join(
        totals, "asin", "left"
    )
    return (
        products_with_totals.select("*", inline(category_nodes()))
        .groupBy("category_path", "depth")
        .agg(
            count("*").alias("products"),
            sum_or_zero("reviews_count_product").alias("review_count"),
            try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("overall_mean"),
        )
    )


def compute_monthly_trend(reviews: DataFrame) -> DataFrame:
    """Return review count, cumulative review count, mean rating and mean helpfulness per UTC month."""
    monthly_stats = reviews.groupBy(
        month_start("unixReviewTime").alias("month_start")
    ).agg(
        count("*").alias("review_count"),
        mean_ignoring_missing("overall").alias("overall_mean"),
        avg(helpful_rate()).alias("helpful_rate_mean"),
    )
    # An unpartitioned window is safe here: there are fewer than 100,000 months from 1970 to 9999.
    running_total = (
        F.sum("review_count")
        .over(Window.orderBy("month_start"))
        .alias("reviews_so_far")
    )
    valid_months = monthly_stats.dropna(subset="month_start")
    return valid_months.select(
        "month_start",
        "review_count",
        running_total,
        "overall_mean",
        "helpful_rate_mean",
    )


def find_rating_drops(reviews: DataFrame, days: int = 30) -> DataFrame:
    """Find each product's period of ``days`` UTC days with the largest total rating shortfall against its mean.

    Products with no shortfall are omitted. Periods start on a day with a review, and ties go to the earliest period.
    Reviews are pre-aggregated by day, which limits each window partition to one row per date.
    """
    if days < 1:
        raise ValueError(f"A period has at least one day, got {days}.")
    dated_ratings = reviews.select(
        "asin", unix_date(utc_day("unixReviewTime")).alias("day"), "overall"
    ).dropna()
    daily_totals = dated_ratings.groupBy("asin", "day").agg(
        count("*").alias("reviews"), F.sum("overall").alias("stars")
    )
    product_window = Window.partitionBy("asin")
    period_window = product_window.orderBy("day").rangeBetween(0, days - 1)
    periods = daily_totals.select(
        "asin",
        (
            F.sum("stars").over(product_window) / F.sum("reviews").over(product_window)
        ).alias("overall_mean"),
        date_from_unix_date("day").alias("period_start"),
        F.sum("reviews").over(period_window).alias("period_reviews"),
        (
            F.sum("stars").over(period_window) / F.sum("reviews").over(period_window)
        ).alias("period_mean"),
    ).withColumn(
        "shortfall", (col("overall_mean") - col("period_mean")) * col("period_reviews")
    )
    sort_keys = [rounded_sort_key("shortfall").desc(), "period_start"]
    return top_k_per_group(
        periods.filter(rounded_sort_key("shortfall") > 0), ["asin"], sort_keys, 1
    ).drop("place")
