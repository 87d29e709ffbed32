"""The nine numeric review and product features, and their correlations."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    try_divide,
    var_pop,
    when,
)

from starsift.analysis.prepare import join_reviews_with_products
from starsift.functions.numbers import known
from starsift.functions.reviews import helpful_pos, helpful_rate
from starsift.operators.aggregates import sum_or_zero, weighted_mean
from starsift.operators.correlation import correlation_matrix, pearson
from starsift.operators.distributions import Ranges, stack_values
from starsift.operators.joins import lookup_join
from starsift.operators.ranks import MeanRanks, weighted_ranks
from starsift.operators.sampling import digest_sample
from starsift.scratch import materialize
from starsift.session import run_concurrently

REVIEW_FEATURES = ("overall", "unixReviewTime", "helpful_rate", "helpful_pos")
PRODUCT_FEATURES = (
    "price",
    "sales_rank",
    "brand_cat",
    "reviews_count_product",
    "overall_mean_product",
)
FEATURES = REVIEW_FEATURES + PRODUCT_FEATURES

# The feature pairs of most interest, and the subset that only uses review-level features.
KEY_PAIRS = (
    ("price", "overall_mean_product"),
    ("brand_cat", "overall_mean_product"),
    ("helpful_rate", "overall"),
    ("unixReviewTime", "helpful_rate"),
    ("unixReviewTime", "overall"),
    ("sales_rank", "overall"),
    ("reviews_count_product", "sales_rank"),
    ("sales_rank", "price"),
)
REVIEW_PAIRS = {
    "rate_overall": ("helpful_rate", "overall"),
    "time_rate": ("unixReviewTime", "helpful_rate"),
    "time_overall": ("unixReviewTime", "overall"),
}


def build_review_features(reviews: DataFrame) -> DataFrame:
    """Return ``_id``, ``asin`` and the four review-level features, with nulls for missing values."""
    derived = {
        "overall": known("overall"),
        "helpful_rate": helpful_rate(),
        "helpful_pos": helpful_pos(),
    }
    return reviews.withColumns(derived).select("_id", "asin", *REVIEW_FEATURES)


def get_complete_review_features(reviews: DataFrame) -> DataFrame:
    """Return the features of reviews that have no nulls in the columns used by ``REVIEW_PAIRS``."""
    return build_review_features(reviews).dropna(
        subset=["overall", "unixReviewTime", "helpful_rate"]
    )


@dataclass(frozen=True)
class FeatureTable:
    """One row per review with all nine features non-null, held as review and product tables and joined on demand.

    This lets product features be processed once per product instead of once per review.
    """

    reviews: DataFrame
    products: DataFrame

    @classmethod
    def build(
        cls, reviews: DataFrame, catalog: DataFrame, with_ranges: bool = False
    ) -> FeatureTable:
        """Build from raw reviews and a cleaned catalog with brand codes. Product totals include incomplete reviews.

        ``with_ranges`` also stores each product's min and max over its complete reviews, as required by :meth:`ranges`.
        """
        review_features = build_review_features(reviews)
        is_complete = reduce(and_, map(isnotnull, REVIEW_FEATURES))
        range_aggs = {
            f"{agg_fn.__name__}_{name}": agg_fn(when(is_complete, col(name)))
            for name in (REVIEW_FEATURES if with_ranges else ())
            for agg_fn in (F.min, F.max)
        }
        totals = review_features.groupBy("asin").agg(
            count("*").alias("reviews_count_product"),
            avg("overall").alias("overall_mean_product"),
            count_if(is_complete).alias("complete_reviews"),
            *[expr.alias(name) for name, expr in range_aggs.items()],
        )
        products = catalog.join(totals, "asin").select(
            "asin", *PRODUCT_FEATURES, "complete_reviews", *range_aggs
        )
        product_features = materialize(products, "product-features")
        return cls(
            review_features.filter(is_complete),
            product_features.filter(col("complete_reviews") > 0).dropna(),
        )

    def rows(self) -> DataFrame:
        """Join reviews to products, returning ``_id`` and the nine features."""
        products = self.products.select("asin", *PRODUCT_FEATURES)
        counts = self.products["asin", "complete_reviews"]
        return lookup_join(
            self.reviews, products, "asin", ["_id"], counts=counts
        ).select("_id", *FEATURES)

    def ranges(self) -> Ranges:
        """Return the min and max of each feature without rescanning the reviews."""
        source_columns = {
            name: (f"min_{name}", f"max_{name}") for name in REVIEW_FEATURES
        }
        source_columns |= {name: (name, name) for name in PRODUCT_FEATURES}
        bounds = [
            array(F.min(min_col), F.max(max_col)).cast("array<double>")
            for min_col, max_col in source_columns.values()
        ]
        return dict(zip(source_columns, map(tuple, self.products.agg(*bounds).first())))

    def stored_values(self) -> DataFrame:
        """Materialize the nine features for statistics that need multiple passes."""
        return materialize(self.rows().drop("_id"), "features")

    def sample(self, n: int) -> DataFrame:
        """Return a deterministic uniform sample of exactly ``n`` rows."""
        population_size = self.products.agg(sum_or_zero("complete_reviews")).first()[0]
        return digest_sample(self.rows(), "_id", n, population_size).drop("place")

    def ranked(self) -> FeatureTable:
        """Replace each feature value with its exact mean rank across all rows.

        The two tables are ranked concurrently. Product features are ranked once per product, weighted by review
        count. Review features have low cardinality, so their ranks can usually be applied without a shuffle.
        """
        rank_jobs = (
            lambda: MeanRanks.fit(self.rows(), REVIEW_FEATURES).apply(
                self.reviews, REVIEW_FEATURES, ["_id"]
            ),
            lambda: materialize(
                weighted_ranks(
                    self.products, PRODUCT_FEATURES, "asin", "complete_reviews"
                ),
                "ranks",
            ),
        )
        return FeatureTable(
            *run_concurrently(self.reviews.sparkSession, lambda job: job(), rank_jobs)
        )


def spearman_matrix(features: FeatureTable) -> DataFrame:
    """Compute the exact Spearman rank correlation for every pair of features."""
    return correlation_matrix(features.ranked().rows(), FEATURES)


def compute_brand_correlations(
    reviews: DataFrame, brands: DataFrame, min_reviews: int = 30
) -> DataFrame:
    """Compute ``REVIEW_PAIRS`` correlations for each brand with enough reviews. ``brands`` is ``(asin, brand)``."""
    coefficients = [pearson(*pair).alias(name) for name, pair in REVIEW_PAIRS.items()]
    per_brand = join_reviews_with_products(
        get_complete_review_features(reviews), brands
    ).groupBy("brand")
    return per_brand.agg(count("*").alias("observations"), *coefficients).filter(
        col("observations") >= min_reviews
    )


def compute_brand_rating_effect(reviews: DataFrame, brands: DataFrame) -> DataFrame:
    """Return one row with the share of rating variance explained by brand (eta squared).

    Unlike a correlation with ``brand_cat``, this does not depend on the arbitrary brand encoding.
    """
    ratings = join_reviews_with_products(
        reviews.select("_id", "asin", "overall").dropna(subset="overall"), brands
    )
    per_brand = materialize(
        ratings.groupBy("brand").agg(
            count("*").alias("rows"),
            avg("overall").alias("mean"),
            var_pop("overall").alias("variance"),
            F.min("overall").alias("lowest"),
            F.max("overall").alias("highest"),
        ),
        "brand-ratings",
    )
    centered = per_brand.withColumn(
        "offset", col("mean") - per_brand.agg(weighted_mean("mean", "rows")).scalar()
    )
    between_var = weighted_mean(F.pow("offset", 2), "rows")
    within_var = weighted_mean("variance", "rows")
    return centered.agg(
        sum_or_zero("rows").alias("observations"),
        count("*").alias("brands"),
        weighted_mean("mean", "rows").alias("overall_mean"),
        when(
            F.min("lowest") < F.max("highest"),
            try_divide(between_var, between_var + within_var),
        ).alias("explained_share"),
    )
