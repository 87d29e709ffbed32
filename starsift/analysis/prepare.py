"""Clean the review and catalog collections for analysis."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starsift import schemas
from starsift.functions.catalog import MAIN_CATEGORY, category_rank
from starsift.functions.numbers import known, round_2dp
from starsift.functions.reviews import helpful_pos, helpful_rate
from starsift.operators.cleaning import (
    fill_defaults,
    fill_with_mean,
    latest_per_key,
    mean_totals,
    struct_to_map,
)
from starsift.operators.joins import lookup_join
from starsift.operators.ranking import number_rows
from starsift.scratch import materialize

# Placeholders for missing catalog text.
TEXT_DEFAULTS = {
    "title": "No Title",
    "brand": "No Brand",
    "description": "No Description",
}

CATALOG_COLUMNS = ("asin", "title", "brand", "description", "price", "sales_rank")
NUMERIC_COLUMNS = ("price", "sales_rank")


class CleaningProfile(str, Enum):
    """Strategy for handling missing values."""

    IMPUTED = "imputed"
    """Missing prices, ranks and text are imputed, and means are not rounded."""

    COMPLETE_CASE = "complete_case"
    """No imputation: each report skips the rows it cannot use, and values are rounded to two decimal places."""


def review_helpful_rate(profile: CleaningProfile = CleaningProfile.IMPUTED) -> Column:
    """Return a review's helpfulness rate, rounded to two decimal places under the complete-case profile."""
    return (
        helpful_rate()
        if profile == CleaningProfile.IMPUTED
        else round_2dp(helpful_rate())
    )


def has_brand(profile: CleaningProfile = CleaningProfile.IMPUTED) -> Column:
    """Check whether a product has a brand. ``No Brand`` only counts as missing under the imputed profile."""
    missing_values = (
        ["", TEXT_DEFAULTS["brand"]] if profile == CleaningProfile.IMPUTED else [""]
    )
    return ~col("brand").isin(missing_values)


def prepare_reviews(
    reviews: DataFrame, profile: CleaningProfile = CleaningProfile.IMPUTED
) -> DataFrame:
    """Drop the database ``_id`` and replace the ``helpful`` votes with ``helpful_rate`` and ``helpful_pos``."""
    derived = {
        "helpful_rate": review_helpful_rate(profile),
        "helpful_pos": helpful_pos(),
    }
    return reviews.withColumns(derived).drop("_id", "helpful")


def attach_sales_rank(meta: DataFrame, category: str = MAIN_CATEGORY) -> DataFrame:
    """Add ``sales_rank`` for a category and drop rows with a null ``asin``. ``salesRank`` may be a map or a struct."""
    normalized = struct_to_map(meta, "salesRank", schemas.META["salesRank"].dataType)
    return normalized.filter(col("asin").isNotNull()).withColumn(
        "sales_rank", category_rank(category=category)
    )


def get_latest_products(meta: DataFrame, category: str = MAIN_CATEGORY) -> DataFrame:
    """Return the most recently loaded catalog row for each product, with its ``sales_rank``. No values are imputed.

    Rows without an ``_id``, such as those from a dump never loaded into the database, are treated as the oldest.
    """
    return latest_per_key(
        attach_sales_rank(meta, category).fillna("", "_id"), ["asin"], "_id"
    )


def clean_products(
    products: DataFrame,
    profile: CleaningProfile = CleaningProfile.IMPUTED,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Apply the cleaning profile to the price, rank and text columns present in ``products``.

    Means are computed from the materialized ``totals`` if given, otherwise from all rows of ``products``.
    """
    if profile == CleaningProfile.COMPLETE_CASE:
        return (
            products.withColumn("price", known("price"))
            if "price" in products.columns
            else products
        )
    imputed = fill_with_mean(
        products, [name for name in NUMERIC_COLUMNS if name in products.columns], totals
    )
    return fill_defaults(
        imputed,
        {
            name: text
            for name, text in TEXT_DEFAULTS.items()
            if name in products.columns
        },
    )


def clean_catalog(
    meta: DataFrame,
    profile: CleaningProfile = CleaningProfile.IMPUTED,
    category: str = MAIN_CATEGORY,
) -> DataFrame:
    """Return one cleaned row per product. The result is fully lazy, so unused columns are pruned."""
    return clean_products(
        get_latest_products(meta, category).select(*CATALOG_COLUMNS), profile
    )


def build_brand_codes(catalog: DataFrame, *measures: Column) -> DataFrame:
    """Number brands from 1, ordered by their smallest ``asin``, returning ``(brand, products, *measures, brand_cat)``."""
    brands = catalog.groupBy("brand").agg(
        F.min("asin").alias("first_asin"), count("*").alias("products"), *measures
    )
    return number_rows(brands, ["first_asin"], "brand_cat").drop("first_asin")


def prepare_catalog(meta: DataFrame, category: str = MAIN_CATEGORY) -> DataFrame:
    """Return the fully cleaned catalog with brand codes. ``No Brand`` is usually a hot key.

    One pass over a few columns computes both the codes and the means, and a second applies them to the products.
    """
    products = fill_defaults(
        get_latest_products(meta, category).select(*CATALOG_COLUMNS), TEXT_DEFAULTS
    )
    brands = build_brand_codes(products, *mean_totals(products, NUMERIC_COLUMNS))
    imputed = fill_with_mean(products, NUMERIC_COLUMNS, brands)
    encoded = lookup_join(
        imputed,
        brands["brand", "brand_cat"],
        "brand",
        ["asin"],
        counts=brands["brand", "products"],
    )
    return encoded.select(*CATALOG_COLUMNS, "brand_cat")


def numeric_catalog(
    meta: DataFrame,
    profile: CleaningProfile = CleaningProfile.IMPUTED,
    category: str = MAIN_CATEGORY,
) -> DataFrame:
    """Return cleaned ``(asin, brand, price, sales_rank)``, backed by a materialized table for repeated reads."""
    products = get_latest_products(meta, category).select(
        "asin", "brand", *NUMERIC_COLUMNS
    )
    return clean_products(materialize(products, "products"), profile)


def clean_selected_products(
    meta: DataFrame, selection: DataFrame, category: str = MAIN_CATEGORY
) -> DataFrame:
    """Return cleaned rows for a small ``selection`` of products (one row per ``asin``), including its columns.

    Rows are filtered at the scan to avoid shuffling other products' text. Means need a pass over the numeric columns.
    """
    all_products = get_latest_products(meta, category)
    totals = materialize(
        all_products.agg(*mean_totals(all_products, NUMERIC_COLUMNS)), "catalog-totals"
    )
    selected_products = get_latest_products(meta.join(selection, "asin"), category)
    return clean_products(
        selected_products.select(*CATALOG_COLUMNS, *selection.drop("asin").columns),
        totals=totals,
    )


def join_reviews_with_products(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add product columns to each review, dropping reviews of products that are not in the catalog."""
    joined = lookup_join(reviews, catalog, "asin", ["_id"])
    return joined.select(
        *reviews.columns, *[name for name in catalog.columns if name != "asin"]
    )


def product_brands(meta: DataFrame) -> DataFrame:
    """Return ``(asin, brand)`` for each product, excluding missing and placeholder brands."""
    return get_latest_products(meta).select("asin", "brand").filter(has_brand())
