"""Data quality checks for the completeness and validity of the stored collections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starsift.analysis.prepare import CATALOG_COLUMNS, NUMERIC_COLUMNS
from starsift.functions.catalog import MAIN_CATEGORY, category_rank
from starsift.functions.numbers import known
from starsift.functions.reviews import total_votes, content_digest, helpful_pos
from starsift.operators.aggregates import sum_or_zero

VALID_RATINGS = (1.0, 2.0, 3.0, 4.0, 5.0)


def catalog_null_profile(products: DataFrame) -> DataFrame:
    """Count nulls in each catalog column before and after cleaning, in a single aggregation.

    Cleaning fills all text nulls. A numeric column stays null only if it has no values to compute a mean from.
    """
    remaining_nulls = {
        name: when(count(known(name)) == 0, count("*")).otherwise(0)
        for name in NUMERIC_COLUMNS
    }
    counts = [
        struct(
            lit(stage).alias("stage"),
            lit(name).alias("column_name"),
            null_count.cast("long").alias("null_count"),
        )
        for name in CATALOG_COLUMNS
        for stage, null_count in (
            ("before", count_if(isnull(name))),
            ("after", remaining_nulls.get(name, lit(0))),
        )
    ]
    profile = products.agg(array(*counts).alias("counts"), count("*").alias("products"))
    return profile.select(inline("counts"), "products")


def audit_collections(
    reviews: DataFrame, meta: DataFrame, category: str = MAIN_CATEGORY
) -> DataFrame:
    """Return ``(check_name, failing, checked)`` for the keys, references, ratings and votes assumed valid elsewhere."""
    results = [
        checks.unpivot("checked", None, "check_name", "failing").select(
            "check_name", "failing", "checked"
        )
        for checks in (_audit_reviews(reviews, meta), _audit_catalog(meta, category))
    ]
    return results[0].union(results[1])


def _audit_reviews(reviews: DataFrame, meta: DataFrame) -> DataFrame:
    """Audit reviews in one scan: group duplicates, aggregate by product, then join to the catalog."""
    has_valid_votes = (array_size("helpful") == 2) & helpful_pos().between(
        0, total_votes()
    )
    flagged = reviews.select(
        "asin",
        content_digest().alias("content"),
        isnull("reviewerID").alias("review_null_reviewer"),
        (~col("overall").isin(*VALID_RATINGS).eqNullSafe(True)).alias(
            "review_bad_rating"
        ),
        (~has_valid_votes.eqNullSafe(True)).alias("review_bad_votes"),
    )
    row_checks = flagged.columns[2:]
    row_count = col("rows")
    duplicate_groups = flagged.groupBy(*flagged.columns).agg(count("*").alias("rows"))
    per_product = duplicate_groups.groupBy("asin").agg(
        F.sum(row_count).alias("rows"),
        F.sum(row_count - 1).alias("review_repeated"),
        *[F.sum(when(col(name), row_count)).alias(name) for name in row_checks],
    )
    catalog_asins = meta.select("asin").distinct().withColumn("listed", lit(True))
    return per_product.join(catalog_asins, "asin", "left").agg(
        sum_or_zero(row_count).alias("checked"),
        sum_or_zero(when(isnull("asin"), row_count)).alias("review_null_asin"),
        sum_or_zero(when(isnotnull("asin") & isnull("listed"), row_count)).alias(
            "review_unknown_product"
        ),
        *[sum_or_zero(name).alias(name) for name in (*row_checks, "review_repeated")],
    )


def _audit_catalog(meta: DataFrame, category: str) -> DataFrame:
    is_unranked = category_rank(category=category).isNull()
    flagged = meta.select(
        "asin", known("price").isNull().alias("unpriced"), is_unranked.alias("unranked")
    )
    return flagged.agg(
        count("*").alias("checked"),
        count_if(isnull("asin")).alias("product_null_asin"),
        (count("asin") - count_distinct("asin")).alias("product_repeated"),
        count_if("unpriced").alias("product_missing_price"),
        count_if("unranked").alias("product_missing_rank"),
    )
