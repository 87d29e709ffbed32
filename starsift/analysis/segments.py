"""Score products by estimated revenue, and cluster them by that score and their good and bad review counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
)

from starsift.analysis.prepare import (
    clean_products,
    clean_selected_products,
    get_latest_products,
    numeric_catalog,
)
from starsift.analysis.totals import compute_polarity_totals
from starsift.frames import create_literal_df
from starsift.functions.catalog import MAIN_CATEGORY, rank_decay
from starsift.functions.numbers import rounded_sort_key
from starsift.operators.clustering import fit_kmeans, minmax_scale
from starsift.operators.joins import fits_broadcast
from starsift.operators.ranking import number_rows, top_k
from starsift.scratch import materialize

NUM_TOP_PRODUCTS = 100
NUM_SEGMENTS = 5
SEED = 10

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z = 1.96

SCALED_COLUMN_MAP = {
    "revenue": "revenue_scaled",
    "good_reviews": "good_scaled",
    "bad_reviews": "bad_scaled",
}
SCALED_FEATURE_COLUMNS = tuple(SCALED_COLUMN_MAP.values())

SWEEP_SCHEMA = "k int, products bigint, centers array<array<double>>, cost double"


def build_reviewed_catalog(
    reviews: DataFrame,
    meta: DataFrame,
    n: int | None = NUM_TOP_PRODUCTS,
    category: str = MAIN_CATEGORY,
) -> DataFrame:
    """Return the ``n`` most reviewed products, cleaned and joined with their review counts.

    If ``n`` is ``None``, return all products without their text columns. The limit is applied before the catalog
    join, so the result has fewer than ``n`` rows if any top products are missing from the catalog.
    """
    review_counts = compute_polarity_totals(reviews).select(
        "asin", "reviews_count_product", "good_reviews", "bad_reviews"
    )
    if n is None:
        return (
            numeric_catalog(meta, category=category)
            .join(review_counts, "asin", "left")
            .fillna(0, review_counts.columns[1:])
        )
    return clean_selected_products(
        meta,
        review_counts.orderBy(desc("reviews_count_product"), "asin").limit(n),
        category,
    )


def with_revenue(products: DataFrame) -> DataFrame:
    """Add ``revenue``, a proxy score: price decayed by sales rank relative to the mean rank of ``products``."""
    return products.withColumn(
        "revenue",
        rank_decay("price", "sales_rank", products.agg(avg("sales_rank")).scalar()),
    )


def scored_products(
    reviews: DataFrame,
    meta: DataFrame,
    n: int | None = NUM_TOP_PRODUCTS,
    category: str = MAIN_CATEGORY,
) -> DataFrame:
    """Return the products from :func:`build_reviewed_catalog` with their revenue score."""
    selected_products = build_reviewed_catalog(reviews, meta, n, category).drop(
        "title", "brand", "description"
    )
    return with_revenue(materialize(selected_products, "selected-products"))


def rank_by_revenue(catalog: DataFrame) -> DataFrame:
    """Rank all products by descending revenue score, adding ``revenue_share`` and ``place``."""
    scored = with_revenue(catalog.select("asin", "price", "sales_rank"))
    ranked = number_rows(
        scored, [rounded_sort_key("revenue").desc_nulls_last(), "asin"]
    )
    revenue_share = try_divide("revenue", ranked.agg(F.sum("revenue")).scalar())
    return ranked.select(*scored.columns, revenue_share.alias("revenue_share"), "place")


def build_cluster_features(scored: DataFrame) -> DataFrame:
    """Return ``(asin, revenue, good_reviews, bad_reviews)`` for scored products with both good and bad reviews."""
    return scored.filter((col("good_reviews") > 0) & (col("bad_reviews") > 0)).select(
        "asin", *SCALED_COLUMN_MAP
    )


def build_scaled_features(scored: DataFrame) -> DataFrame:
    """Return the features from :func:`build_cluster_features`, both raw and min-max scaled to [0, 1]."""
    return minmax_scale(build_cluster_features(scored), SCALED_COLUMN_MAP)


def assign_segments(
    scaled: DataFrame, k: int = NUM_SEGMENTS, seed: int = SEED, starts: int = 1
) -> DataFrame:
    """Return each product's scaled features and k-means ``cluster``. Cluster 0 has the highest mean revenue."""
    features = materialize(scaled.select("asin", *SCALED_FEATURE_COLUMNS), "points")
    (model,) = fit_kmeans(features, "asin", SCALED_FEATURE_COLUMNS, [k], seed, starts)
    return features.withColumn("cluster", model.nearest())


def sweep_segment_counts(
    scaled: DataFrame, k_values: Sequence[int], seed: int = SEED, starts: int = 1
) -> DataFrame:
    """Return ``(k, products, centers, cost)`` for each ``k`` the data supports, for use with the elbow method."""
    features = materialize(scaled.select("asin", *SCALED_FEATURE_COLUMNS), "points")
    rows = [
        (k, sum(model.sizes), [list(center) for center in model.centers], model.cost)
        for k, model in zip(
            k_values,
            fit_kmeans(
                features, "asin", SCALED_FEATURE_COLUMNS, k_values, seed, starts
            ),
        )
        if len(model.centers) == k
    ]
    return create_literal_df(features.sparkSession, rows, SWEEP_SCHEMA)


def profile_segments(segments: DataFrame, scored: DataFrame) -> DataFrame:
    """Summarize each cluster's size, unscaled means and highest-scoring product, to help choose one to examine."""
    return (
        scored.join(segments.select("asin", "cluster"), "asin")
        .groupBy("cluster")
        .agg(
            count("*").alias("products"),
            *[
                avg(name).alias(f"{name}_mean")
                for name in ("price", "sales_rank", *SCALED_COLUMN_MAP)
            ],
            min_by("asin", struct(-rounded_sort_key("revenue"), "asin")).alias(
                "top_asin"
            ),
        )
    )


def find_improvement_candidates(
    scored: DataFrame, n: int = NUM_TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``n`` products by ``revenue_at_risk``, the revenue score times the share of bad reviews.

    ``bad_share`` is the lower bound of the Wilson score interval, so one bad review does not outrank a hundred.
    """
    non_neutral_count = col("good_reviews") + col("bad_reviews")
    p_hat = try_divide("bad_reviews", non_neutral_count)
    z2_over_n = try_divide(lit(CONFIDENCE_Z**2), non_neutral_count)
    lower_bound = (
        p_hat + z2_over_n / 2 - sqrt(z2_over_n * (p_hat * (1 - p_hat) + z2_over_n / 4))
    ) / (1 + z2_over_n)
    candidates = scored.filter(col("bad_reviews") > 0).select(
        "asin", *SCALED_COLUMN_MAP, lower_bound.alias("bad_share")
    )
    at_risk = candidates.withColumn(
        "revenue_at_risk", col("revenue") * col("bad_share")
    )
    return top_k(
        at_risk, [rounded_sort_key("revenue_at_risk").desc_nulls_last(), "asin"], n
    )


def get_products_by_keys(meta: DataFrame, keys: DataFrame | Sequence[str]) -> DataFrame:
    """Look up cleaned ``(asin, title, description)`` rows by a list of ASINs or a DataFrame's ``asin`` column."""
    if not isinstance(keys, DataFrame):
        return _get_clean_listings(meta.filter(col("asin").isin(list(keys))))
    keys = keys.select("asin").distinct()
    if fits_broadcast(keys, "asin"):
        # Filter at the scan with a broadcast semi join to avoid shuffling the text of unmatched products.
        return _get_clean_listings(meta.join(broadcast(keys), "asin", "left_semi"))
    return _get_clean_listings(meta).join(keys, "asin", "left_semi")


def get_segment_members(
    segments: DataFrame, meta: DataFrame, cluster: int | None = None
) -> DataFrame:
    """Return ``(asin, cluster, title, description)`` for the given cluster, or for all clusters if it is ``None``."""
    members = (
        segments if cluster is None else segments.filter(col("cluster") == cluster)
    )
    return members.select("asin", "cluster").join(
        get_products_by_keys(meta, members), "asin"
    )


def _get_clean_listings(meta: DataFrame) -> DataFrame:
    return clean_products(
        get_latest_products(meta).select("asin", "title", "description")
    )
