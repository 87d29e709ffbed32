"""Ten top-N reports on products, reviewers and brands.

Each report takes a DataFrame from :mod:`starsift.analysis.totals` and returns ``place``, the entity key and its
metrics. Means are rounded to six decimals for sorting, nulls sort last, and the entity key is the final tiebreaker.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, lit

from starsift import files
from starsift.analysis import totals
from starsift.analysis.prepare import CleaningProfile
from starsift.frames import create_literal_df
from starsift.functions.numbers import rounded_sort_key, format_2dp, round_2dp
from starsift.operators.ranking import number_rows, top_k
from starsift.scratch import materialize
from starsift.session import run_concurrently
from starsift.sources.report_csv import write_report_csv

LONG_LIST, SHORT_LIST = 100, 50


@dataclass(frozen=True)
class ReportLayout:
    """Row limit and columns of an exported report."""

    rows: int
    entity: str
    measures: Mapping[str, str]

    @property
    def schema(self) -> str:
        """DDL schema of the report's CSV file."""
        return ", ".join(
            f"{name} {dtype}"
            for name, dtype in {self.entity: "string", **self.measures}.items()
        )


# Report layouts, keyed by export name.
REPORT_LAYOUTS = {
    "df_1": ReportLayout(LONG_LIST, "asin", {"reviews_count_product": "bigint"}),
    "df_2": ReportLayout(LONG_LIST, "reviewerID", {"reviews_count_reviewer": "bigint"}),
    "df_3": ReportLayout(SHORT_LIST, "brand", {"reviews_count_brand": "bigint"}),
    "df_4": ReportLayout(SHORT_LIST, "brand", {"price_mean": "double"}),
    "df_5": ReportLayout(
        LONG_LIST,
        "asin",
        {"overall_mean_product": "double", "reviews_count_product": "bigint"},
    ),
    "df_6": ReportLayout(
        LONG_LIST,
        "brand",
        {"overall_mean_brand": "double", "reviews_count_brand": "bigint"},
    ),
    "df_7": ReportLayout(
        LONG_LIST,
        "reviewerID",
        {"helpful_rate_mean": "double", "helpful_pos_sum": "bigint"},
    ),
    "df_8": ReportLayout(
        LONG_LIST,
        "reviewerID",
        {"helpful_rate_mean": "double", "helpful_pos_sum": "bigint"},
    ),
    "df_9": ReportLayout(LONG_LIST, "asin", {"sales_rank": "bigint"}),
    "df_10": ReportLayout(SHORT_LIST, "brand", {"sales_rank_mean": "double"}),
}


def most_reviewed_products(products: DataFrame, n: int = LONG_LIST) -> DataFrame:
    """Return the most reviewed products, including those not in the catalog. Null ASINs are grouped into one row."""
    return top_k(
        products.select("asin", "reviews_count_product"),
        [desc("reviews_count_product"), "asin"],
        n,
    )


def get_most_active_reviewers(reviewers: DataFrame, n: int = LONG_LIST) -> DataFrame:
    """Return the reviewers with the most reviews. Null reviewer IDs are grouped into one row."""
    sort_keys = [desc("reviews_count_reviewer"), "reviewerID"]
    return top_k(reviewers.select("reviewerID", "reviews_count_reviewer"), sort_keys, n)


def get_most_reviewed_brands(brands: DataFrame, n: int = SHORT_LIST) -> DataFrame:
    """Return the brands whose products have the most reviews."""
    return top_k(
        _filter_reviewed_brands(brands).select("brand", "reviews_count_brand"),
        [desc("reviews_count_brand"), "brand"],
        n,
    )


def get_most_expensive_brands(
    brands: DataFrame,
    n: int = SHORT_LIST,
    profile: CleaningProfile = CleaningProfile.IMPUTED,
) -> DataFrame:
    """Return the top brands by review-weighted mean price. Complete-case means are rounded only after ranking."""
    brand_prices = _drop_nulls_unless_imputed(
        _filter_reviewed_brands(brands).select("brand", "price_mean"), profile
    )
    report = top_k(
        brand_prices, [rounded_sort_key("price_mean").desc_nulls_last(), "brand"], n
    )
    if profile == CleaningProfile.IMPUTED:
        return report
    return report.withColumns(
        {
            "price_mean": format_2dp("price_mean"),
            "price_mean_unrounded": col("price_mean"),
        }
    )


def get_best_rated_products(
    products: DataFrame,
    n: int = LONG_LIST,
    profile: CleaningProfile = CleaningProfile.IMPUTED,
) -> DataFrame:
    """Return the top products by mean rating, then review count. No minimum review count is applied."""
    return _get_best_rated(
        products, "asin", "overall_mean_product", "reviews_count_product", n, profile
    )


def get_best_rated_brands(
    brands: DataFrame,
    n: int = LONG_LIST,
    profile: CleaningProfile = CleaningProfile.IMPUTED,
) -> DataFrame:
    """Return the top brands by mean rating, then review count."""
    return _get_best_rated(
        _filter_reviewed_brands(brands),
        "brand",
        "overall_mean_brand",
        "reviews_count_brand",
        n,
        profile,
    )


def get_most_helpful_reviewers(reviewers: DataFrame, n: int = LONG_LIST) -> DataFrame:
    """Return the reviewers with the highest mean helpfulness, among those with at least one helpful vote."""
    sort_keys = [
        rounded_sort_key("helpful_rate_mean").desc_nulls_last(),
        desc("helpful_pos_sum"),
        "reviewerID",
    ]
    return top_k(_filter_helpful_reviewers(reviewers), sort_keys, n)


def get_least_helpful_reviewers(reviewers: DataFrame, n: int = LONG_LIST) -> DataFrame:
    """Return the reviewers with the lowest mean helpfulness, among those with at least one helpful vote."""
    sort_keys = [
        rounded_sort_key("helpful_rate_mean").asc_nulls_last(),
        "helpful_pos_sum",
        "reviewerID",
    ]
    return top_k(_filter_helpful_reviewers(reviewers), sort_keys, n)


def get_best_selling_products(
    catalog: DataFrame,
    n: int = LONG_LIST,
    profile: CleaningProfile = CleaningProfile.IMPUTED,
) -> DataFrame:
    """Return the products with the lowest sales rank in a cleaned catalog, including those with imputed ranks."""
    report = top_k(
        _drop_nulls_unless_imputed(catalog.select("asin", "sales_rank"), profile),
        [asc_nulls_last("sales_rank"), "asin"],
        n,
    )
    return (
        report
        if profile == CleaningProfile.IMPUTED
        else report.withColumnRenamed("sales_rank", "sales_rank_sports_etc")
    )


def get_best_selling_brands(
    brands: DataFrame,
    n: int = SHORT_LIST,
    profile: CleaningProfile = CleaningProfile.IMPUTED,
) -> DataFrame:
    """Return the brands with the lowest mean sales rank, including those without reviews.

    Complete-case means are rounded only after ranking.
    """
    brand_ranks = _drop_nulls_unless_imputed(
        brands.select("brand", "sales_rank_mean"), profile
    )
    report = top_k(
        brand_ranks, [rounded_sort_key("sales_rank_mean").asc_nulls_last(), "brand"], n
    )
    if profile == CleaningProfile.IMPUTED:
        return report
    return report.select(
        "place",
        "brand",
        format_2dp("sales_rank_mean").alias("sales_rank_sports_etc_mean"),
    )


def rank_products_by_rating(products: DataFrame) -> DataFrame:
    """Rank all products in the same order as :func:`get_best_rated_products`, with no row limit."""
    metric_cols = ("overall_mean_product", "reviews_count_product")
    product_ratings = products.filter(col("asin").isNotNull()).select(
        "asin", *metric_cols
    )
    return number_rows(
        product_ratings,
        _rating_sort_keys("asin", *metric_cols, CleaningProfile.IMPUTED),
    ).select("asin", "place", *metric_cols)


def build_all_reports(
    reviews: DataFrame,
    catalog: DataFrame,
    profile: CleaningProfile = CleaningProfile.IMPUTED,
) -> dict[str, DataFrame]:
    """Build all ten reports, keyed by export name, from four shared materialized tables.

    Each report has at most 100 rows and is collected into a literal DataFrame, so it can be exported, displayed and
    unioned without recomputation. ``catalog`` must have been cleaned with the same profile.
    """
    spark = reviews.sparkSession
    catalog = catalog.select("asin", "brand", "price", "sales_rank")
    shared_inputs = [
        totals.product_totals(reviews),
        totals.reviewer_totals(reviews, profile),
        catalog,
    ]
    products, reviewers, catalog = run_concurrently(spark, materialize, shared_inputs)
    brands = materialize(
        totals.brand_totals(products, catalog, profile).drop("top_asin")
    )
    lazy_reports = {
        "df_1": most_reviewed_products(products),
        "df_2": get_most_active_reviewers(reviewers),
        "df_3": get_most_reviewed_brands(brands),
        "df_4": get_most_expensive_brands(brands, profile=profile),
        "df_5": get_best_rated_products(products, profile=profile),
        "df_6": get_best_rated_brands(brands, profile=profile),
        "df_7": get_most_helpful_reviewers(reviewers),
        "df_8": get_least_helpful_reviewers(reviewers),
        "df_9": get_best_selling_products(catalog, profile=profile),
        "df_10": get_best_selling_brands(brands, profile=profile),
    }
    collected_reports = run_concurrently(
        spark,
        lambda df: create_literal_df(spark, df.collect(), df.schema),
        lazy_reports.values(),
    )
    return dict(zip(lazy_reports, collected_reports))


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports into a common schema: ``report``, ``place`` if present, ``entity`` and two numeric metrics."""

    def normalize_schema(name: str, report: DataFrame) -> DataFrame:
        entity_col = REPORT_LAYOUTS[name].entity
        # Skip the formatted version of a metric that also has an unrounded column.
        selected_cols = [
            column
            for column in report.columns
            if f"{column}_unrounded" not in report.columns
        ]
        metric_cols = [
            col(column)
            for column in selected_cols
            if column not in ("place", entity_col)
        ] + [lit(None)]
        return report.select(
            lit(name).alias("report"),
            *(["place"] if "place" in selected_cols else []),
            col(entity_col).alias("entity"),
            metric_cols[0].try_cast("double").alias("measure_1"),
            metric_cols[1].try_cast("double").alias("measure_2"),
        )

    return reduce(
        DataFrame.union,
        (normalize_schema(name, report) for name, report in reports.items()),
    )


def get_report_path(folder: str, name: str) -> str:
    """Return the path of a report's CSV file."""
    return files.join_path(folder, f"{name}.csv")


def export_reports(reports: Mapping[str, DataFrame], folder: str) -> None:
    """Write each report to a single CSV file, overwriting the previous export."""

    def export_report(name: str) -> None:
        write_report_csv(
            reports[name], get_report_path(folder, name), REPORT_LAYOUTS[name].rows
        )

    run_concurrently(next(iter(reports.values())).sparkSession, export_report, reports)


def _filter_reviewed_brands(brands: DataFrame) -> DataFrame:
    return brands.filter(col("reviews_count_brand") > 0)


def _drop_nulls_unless_imputed(df: DataFrame, profile: CleaningProfile) -> DataFrame:
    return df if profile == CleaningProfile.IMPUTED else df.dropna()


def _filter_helpful_reviewers(reviewers: DataFrame) -> DataFrame:
    helpful_reviewers = reviewers.filter(
        col("reviewerID").isNotNull() & col("helpful_pos_sum").isNotNull()
    )
    return helpful_reviewers.select(
        "reviewerID", "helpful_rate_mean", "helpful_pos_sum"
    )


def _rating_sort_keys(
    entity_col: str, mean_col: str, count_col: str, profile: CleaningProfile
) -> list[Column]:
    # Complete-case reports sort on the displayed two-decimal value, so 4.996 ties with 5.
    rating_key = (
        rounded_sort_key(mean_col)
        if profile == CleaningProfile.IMPUTED
        else round_2dp(mean_col)
    )
    return [rating_key.desc_nulls_last(), desc(count_col), asc(entity_col)]


def _get_best_rated(
    df: DataFrame,
    entity_col: str,
    mean_col: str,
    count_col: str,
    n: int,
    profile: CleaningProfile,
) -> DataFrame:
    ratings = df.filter(col(entity_col).isNotNull()).select(
        entity_col, mean_col, count_col
    )
    report = top_k(
        ratings, _rating_sort_keys(entity_col, mean_col, count_col, profile), n
    )
    return (
        report
        if profile == CleaningProfile.IMPUTED
        else report.withColumn(mean_col, format_2dp(mean_col))
    )
