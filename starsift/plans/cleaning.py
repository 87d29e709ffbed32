"""Jobs that clean, audit and subset the stored collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.analysis import prepare, quality, trials
from starsift.plans.inputs import Inputs
from starsift.scratch import new_scratch_path
from starsift.sources.database import Source, read_collection, save_table


def prepare_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Return all reviews, with the vote pair replaced by a helpfulness rate and count."""
    return prepare.prepare_reviews(read_collection(spark, source, "reviews"))


def prepare_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per product with its sales rank and brand code, imputing missing prices, ranks and text."""
    return Inputs(spark, source).coded_catalog()


def catalog_null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the nulls in each catalog column before and after cleaning."""
    return quality.catalog_null_profile(Inputs(spark, source).products())


def collection_quality_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that fail each of ten data quality checks on keys, references, ratings and votes."""
    inputs = Inputs(spark, source)
    return quality.audit_collections(inputs.reviews(), inputs.meta(), inputs.category)


def reviews_with_products(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Join reviews to their cleaned product fields and save a denormalized table, dropping unmatched reviews."""
    reviews = read_collection(spark, source, "reviews").select(
        "_id", "asin", "reviewerID", "overall", "summary", "reviewText"
    )
    catalog = Inputs(spark, source).catalog().drop("description")
    return save_table(
        prepare.join_reviews_with_products(reviews, catalog),
        output or new_scratch_path(spark, "wide"),
        "reviews_with_products",
    )


def trial_databases(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write nested trial databases of 1,000, 10,000 and 50,000 products with all their reviews, and list them."""
    reviews = read_collection(spark, source, "reviews")
    meta = read_collection(spark, source, "meta")
    return trials.write_trial_databases(
        reviews, meta, output or new_scratch_path(spark, "trials")
    )
