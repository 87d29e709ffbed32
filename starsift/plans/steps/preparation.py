"""Projection, filtering and imputation steps that clean the review and product metadata collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starsift.analysis import prepare
from starsift.analysis.prepare import CATALOG_COLUMNS, TEXT_DEFAULTS, CleaningProfile
from starsift.functions import catalog, numbers, reviews
from starsift.operators import cleaning
from starsift.plans.inputs import Inputs
from starsift.sources.database import Source

POLARITIES = {"good": reviews.is_good, "bad": reviews.is_bad}


def project_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Drop the document ID, nested fields and image URL from the catalog rows."""
    return (
        Inputs(spark, source)
        .meta()
        .drop("_id", "salesRank", "categories", "related", "imUrl")
    )


def blank_to_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return the catalog text columns with empty strings replaced by null."""
    return cleaning.blank_to_null(
        Inputs(spark, source).meta().select("_id", *TEXT_DEFAULTS), TEXT_DEFAULTS
    )


def fill_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Return the catalog text columns with missing values replaced by defaults."""
    return cleaning.fill_defaults(
        Inputs(spark, source).meta().select("_id", *TEXT_DEFAULTS), TEXT_DEFAULTS
    )


def category_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each catalog row's sales rank in the configured category."""
    inputs = Inputs(spark, source)
    return inputs.meta().select(
        "_id", catalog.category_rank(category=inputs.category).alias("sales_rank")
    )


def attach_sales_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product with its sales rank, before imputation."""
    return Inputs(spark, source).products().select(*CATALOG_COLUMNS)


def impute_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's price, imputing missing values with the catalog mean."""
    return Inputs(spark, source).catalog().select("asin", "price")


def impute_sales_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's sales rank, imputing missing values with the truncated catalog mean."""
    return Inputs(spark, source).catalog().select("asin", "sales_rank")


def drop_incomplete(spark: SparkSession, source: Source) -> DataFrame:
    """Drop products with a missing brand, price or sales rank."""
    return (
        Inputs(spark, source)
        .products()
        .select("asin", "brand", "price", "sales_rank")
        .dropna()
    )


def filter_known_brand(
    spark: SparkSession,
    source: Source,
    profile: CleaningProfile = CleaningProfile.IMPUTED,
) -> DataFrame:
    """Return the products with a known brand, as used in the brand reports."""
    return (
        Inputs(spark, source)
        .products()
        .select("asin", "brand")
        .filter(prepare.has_brand(profile))
    )


def encode_brand(spark: SparkSession, source: Source) -> DataFrame:
    """Return the integer code and product count for each brand."""
    return prepare.build_brand_codes(Inputs(spark, source).catalog())


def prepare_meta(
    spark: SparkSession,
    source: Source,
    profile: CleaningProfile = CleaningProfile.COMPLETE_CASE,
) -> DataFrame:
    """Return the catalog prepared for reporting with the given cleaning profile."""
    inputs = Inputs(spark, source, profile)
    return (
        inputs.coded_catalog()
        if profile == CleaningProfile.IMPUTED
        else inputs.catalog()
    )


def filter_by_polarity(
    spark: SparkSession,
    source: Source,
    polarity: str = "bad",
    neutral: float = reviews.NEUTRAL_RATING,
) -> DataFrame:
    """Return the reviews with the given polarity, either ``good`` or ``bad``."""
    filtered_reviews = (
        Inputs(spark, source).reviews().filter(POLARITIES[polarity](neutral))
    )
    return filtered_reviews.select("_id", "asin", "reviewerID", "overall")


def filter_product(
    spark: SparkSession, source: Source, asin: str | None = None
) -> DataFrame:
    """Return all reviews of one product, defaulting to the most-reviewed product."""
    inputs = Inputs(spark, source)
    return inputs.reviews().filter(col("asin") == lit(inputs.chosen_product(asin)))


def helpful_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each review's helpful votes as a percentage of its total votes."""
    return (
        Inputs(spark, source)
        .reviews()
        .select("_id", reviews.helpful_rate().alias("helpful_rate"))
    )


def helpful_pos(spark: SparkSession, source: Source) -> DataFrame:
    """Return the helpful vote count for each review."""
    return (
        Inputs(spark, source)
        .reviews()
        .select("_id", reviews.helpful_pos().alias("helpful_pos"))
    )


def format_2dp(spark: SparkSession, source: Source) -> DataFrame:
    """Return each review's helpfulness rate rounded to two decimal places, as both a string and a number."""
    return helpful_rate(spark, source).select(
        "_id",
        numbers.format_2dp("helpful_rate").alias("rate_text"),
        numbers.round_2dp("helpful_rate").alias("rate"),
    )
