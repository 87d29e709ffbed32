"""Aggregation and sorting steps used by the reports, without the reports' row limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, desc_nulls_last

from starsift.analysis.prepare import prepare_reviews
from starsift.functions.numbers import rounded_sort_key
from starsift.functions.reviews import helpful_pos
from starsift.operators import aggregates, ranking
from starsift.plans.inputs import Inputs
from starsift.sources.database import Source, read_collection


def grouped_count(spark: SparkSession, source: Source, key: str = "asin") -> DataFrame:
    """Count reviews grouped by ``key``."""
    return Inputs(spark, source).reviews().groupBy(key).agg(count("*").alias("reviews"))


def grouped_mean(
    spark: SparkSession,
    source: Source,
    key: str = "reviewerID",
    measure: str = "helpful_rate",
) -> DataFrame:
    """Average ``measure`` over the prepared reviews, grouped by ``key``."""
    prepared_reviews = prepare_reviews(Inputs(spark, source).reviews())
    return prepared_reviews.groupBy(key).agg(
        aggregates.mean_ignoring_missing(measure).alias(f"{measure}_mean")
    )


def grouped_nonzero_sum(
    spark: SparkSession,
    source: Source,
    key: str = "reviewerID",
    measure: str = "helpful_pos",
) -> DataFrame:
    """Sum ``measure`` over the prepared reviews, grouped by ``key``, dropping groups with no nonzero values."""
    prepared_reviews = prepare_reviews(Inputs(spark, source).reviews())
    sum_column = f"{measure}_sum"
    return (
        prepared_reviews.groupBy(key)
        .agg(aggregates.nonzero_sum(measure).alias(sum_column))
        .dropna(subset=sum_column)
    )


def mean_with_support(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean rating and review count for each reviewed product."""
    product_totals = Inputs(spark, source).product_totals().dropna(subset="asin")
    return product_totals.select(
        "asin", "overall_mean_product", "reviews_count_product"
    )


def global_mean(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the catalog-wide mean price and sales rank used for imputation, ignoring missing values."""
    mean_exprs = (
        aggregates.mean_ignoring_missing(name).alias(f"{name}_mean")
        for name in ("price", "sales_rank")
    )
    return Inputs(spark, source).products().agg(*mean_exprs)


def null_profile(
    spark: SparkSession, source: Source, name: str = "reviews"
) -> DataFrame:
    """Count the nulls in each column of a stored collection."""
    return aggregates.null_profile(read_collection(spark, source, name))


def report_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate review and product counts by brand for charting, including the ASIN for single-product groups."""
    inputs = Inputs(spark, source)
    branded_products = inputs.product_totals().join(inputs.product_brands(), "asin")
    return aggregates.summarize(
        branded_products, ["brand"], ["reviews_count_product"], ["asin"]
    )


def filter_measure_range(
    spark: SparkSession,
    source: Source,
    low: float | None = 10,
    high: float | None = None,
) -> DataFrame:
    """Filter :func:`report_summary` to brands whose review count is within the optional bounds."""
    return report_summary(spark, source).filter(
        aggregates.in_range("reviews_count_product", low, high)
    )


def sort_by_measure(
    spark: SparkSession, source: Source, ascending: bool = False
) -> DataFrame:
    """Sort reviewed products by review count."""
    return grouped_count(spark, source).orderBy(
        ["reviews", "asin"], ascending=[ascending, True]
    )


def sort_by_measures(
    spark: SparkSession, source: Source, ascending: bool = False
) -> DataFrame:
    """Sort reviewers with at least one helpful vote by mean helpfulness rate, then by total helpful votes."""
    reviewer_totals = (
        Inputs(spark, source).reviewer_totals().drop("reviews_count_reviewer")
    )
    reviewers = reviewer_totals.dropna(subset=["reviewerID", "helpful_pos_sum"])
    direction = asc_nulls_last if ascending else desc_nulls_last
    return reviewers.orderBy(
        direction(rounded_sort_key("helpful_rate_mean")),
        direction("helpful_pos_sum"),
        "reviewerID",
    )


def top_k(spark: SparkSession, source: Source, n: int = 100) -> DataFrame:
    """Return the ``n`` reviews with the most helpful votes."""
    review_votes = (
        Inputs(spark, source)
        .reviews()
        .select("_id", "asin", helpful_pos().alias("helpful_pos"))
    )
    return ranking.top_k(review_votes, [desc_nulls_last("helpful_pos"), "_id"], n)
