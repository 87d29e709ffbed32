"""Scoring, feature scaling and clustering steps for the cleaned catalog."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.analysis import segments
from starsift.analysis.features import FEATURES
from starsift.analysis.prepare import CATALOG_COLUMNS
from starsift.analysis.segments import (
    SCALED_FEATURE_COLUMNS,
    NUM_SEGMENTS,
    NUM_TOP_PRODUCTS,
)
from starsift.functions.reviews import is_complaint
from starsift.plans.inputs import Inputs
from starsift.plans.segmentation import catalog_segments
from starsift.sources.database import Source


def assemble_features(spark: SparkSession, source: Source) -> DataFrame:
    """Assemble each review's nine features into a vector, returned as an array column."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="vector")
    assembled = assembler.transform(Inputs(spark, source).features().rows())
    return assembled.select("_id", vector_to_array(col("vector")).alias("features"))


def most_reviewed_catalog(
    spark: SparkSession, source: Source, n: int = NUM_TOP_PRODUCTS
) -> DataFrame:
    """Return the cleaned catalog rows for the ``n`` most-reviewed products."""
    inputs = Inputs(spark, source)
    return segments.build_reviewed_catalog(
        inputs.reviews(), inputs.meta(), n, inputs.category
    ).select(*CATALOG_COLUMNS, "reviews_count_product")


def products_in_set(spark: SparkSession, source: Source) -> DataFrame:
    """Return the listings of products with at least one complaint."""
    inputs = Inputs(spark, source)
    return segments.get_products_by_keys(
        inputs.meta(), inputs.reviews().filter(is_complaint())
    )


def rank_decay(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's price, sales rank and the revenue score derived from them."""
    return segments.with_revenue(Inputs(spark, source).numeric_catalog().drop("brand"))


def revenue_score(
    spark: SparkSession, source: Source, n: int | None = None
) -> DataFrame:
    """Compute revenue scores for the ``n`` most-reviewed products (default: all), scaled relative to that set."""
    return Inputs(spark, source).scored_products(n).select("asin", "revenue")


def product_cluster_features(
    spark: SparkSession, source: Source, n: int | None = None
) -> DataFrame:
    """Return unscaled clustering features for the ``n`` most-reviewed products (default: all)."""
    return segments.build_cluster_features(Inputs(spark, source).scored_products(n))


def minmax_scale(
    spark: SparkSession, source: Source, n: int | None = None
) -> DataFrame:
    """Return min-max scaled clustering features for the ``n`` most-reviewed products (default: all)."""
    return segments.build_scaled_features(
        Inputs(spark, source).scored_products(n)
    ).select("asin", *SCALED_FEATURE_COLUMNS)


def kmeans_clusters(
    spark: SparkSession, source: Source, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign a k-means cluster to each product that has both good and bad reviews."""
    return catalog_segments(spark, source, k).select("asin", "cluster")


def cluster_members(
    spark: SparkSession, source: Source, cluster: int | None = None
) -> DataFrame:
    """Return the listings in each cluster of the full catalog, optionally filtered to one ``cluster``."""
    return segments.get_segment_members(
        kmeans_clusters(spark, source), Inputs(spark, source).meta(), cluster
    )
