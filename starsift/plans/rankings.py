"""Jobs for the ten ranking reports, their export and the dashboard built from them.

Jobs ending in ``_cc`` are complete-case variants: they drop missing values instead of imputing them and format means
to two decimal places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift import files
from starsift.analysis import dashboard, ingest, reports
from starsift.analysis.prepare import CleaningProfile, clean_products
from starsift.analysis.reports import LONG_LIST, SHORT_LIST
from starsift.analysis.totals import compute_brand_mean_ranks
from starsift.plans import loading
from starsift.plans.inputs import Inputs
from starsift.scratch import new_scratch_path
from starsift.session import run_concurrently
from starsift.sources.database import Source

COMPLETE_CASE = CleaningProfile.COMPLETE_CASE


def most_reviewed_products(
    spark: SparkSession, source: Source, n: int = LONG_LIST
) -> DataFrame:
    """Return the top ``n`` products by review count."""
    return reports.most_reviewed_products(Inputs(spark, source).product_totals(), n)


def most_active_reviewers(
    spark: SparkSession, source: Source, n: int = LONG_LIST
) -> DataFrame:
    """Return the top ``n`` reviewers by review count."""
    return reports.get_most_active_reviewers(Inputs(spark, source).reviewer_totals(), n)


def most_reviewed_brands(
    spark: SparkSession, source: Source, n: int = SHORT_LIST
) -> DataFrame:
    """Return the top ``n`` brands by review count."""
    return reports.get_most_reviewed_brands(Inputs(spark, source).brand_totals(), n)


def priciest_brands(
    spark: SparkSession, source: Source, n: int = SHORT_LIST
) -> DataFrame:
    """Return the top ``n`` brands by review-weighted mean price, after imputing missing prices."""
    return reports.get_most_expensive_brands(Inputs(spark, source).brand_totals(), n)


def best_rated_products(
    spark: SparkSession, source: Source, n: int = LONG_LIST
) -> DataFrame:
    """Return the top ``n`` products by mean rating, breaking ties by highest review count."""
    return reports.get_best_rated_products(Inputs(spark, source).product_totals(), n)


def best_rated_brands(
    spark: SparkSession, source: Source, n: int = LONG_LIST
) -> DataFrame:
    """Return the top ``n`` brands by mean rating, breaking ties by highest review count."""
    return reports.get_best_rated_brands(Inputs(spark, source).brand_totals(), n)


def most_helpful_reviewers(
    spark: SparkSession, source: Source, n: int = LONG_LIST
) -> DataFrame:
    """Return the top ``n`` reviewers by mean helpfulness."""
    return reports.get_most_helpful_reviewers(
        Inputs(spark, source).reviewer_totals(), n
    )


def least_helpful_reviewers(
    spark: SparkSession, source: Source, n: int = LONG_LIST
) -> DataFrame:
    """Return the bottom ``n`` reviewers by mean helpfulness, among those with at least one helpful vote."""
    return reports.get_least_helpful_reviewers(
        Inputs(spark, source).reviewer_totals(), n
    )


def best_selling_products(
    spark: SparkSession, source: Source, n: int = LONG_LIST
) -> DataFrame:
    """Return the ``n`` products with the best sales rank, after imputing missing ranks."""
    return reports.get_best_selling_products(Inputs(spark, source).catalog(), n)


def best_selling_brands(
    spark: SparkSession, source: Source, n: int = SHORT_LIST
) -> DataFrame:
    """Return the ``n`` brands with the best mean sales rank, after imputing missing ranks."""
    return reports.get_best_selling_brands(
        compute_brand_mean_ranks(Inputs(spark, source).catalog()), n
    )


def most_reviewed_brands_cc(
    spark: SparkSession, source: Source, n: int = SHORT_LIST
) -> DataFrame:
    """Return the top ``n`` brands by review count, excluding only products with a missing brand."""
    return reports.get_most_reviewed_brands(
        Inputs(spark, source, COMPLETE_CASE).brand_totals(), n
    )


def priciest_brands_cc(
    spark: SparkSession, source: Source, n: int = SHORT_LIST
) -> DataFrame:
    """Return the top ``n`` brands by review-weighted mean price, excluding missing prices."""
    return reports.get_most_expensive_brands(
        Inputs(spark, source, COMPLETE_CASE).brand_totals(), n, COMPLETE_CASE
    )


def best_rated_products_cc(
    spark: SparkSession, source: Source, n: int = LONG_LIST
) -> DataFrame:
    """Return the top ``n`` products by mean rating rounded to two decimals."""
    return reports.get_best_rated_products(
        Inputs(spark, source).product_totals(), n, COMPLETE_CASE
    )


def best_rated_brands_cc(
    spark: SparkSession, source: Source, n: int = LONG_LIST
) -> DataFrame:
    """Return the top ``n`` brands by mean rating rounded to two decimals."""
    return reports.get_best_rated_brands(
        Inputs(spark, source, COMPLETE_CASE).brand_totals(), n, COMPLETE_CASE
    )


def most_helpful_reviewers_cc(
    spark: SparkSession, source: Source, n: int = LONG_LIST
) -> DataFrame:
    """Return the ``n`` most helpful reviewers, rounding each review's helpfulness rate to two decimals."""
    return reports.get_most_helpful_reviewers(
        Inputs(spark, source, COMPLETE_CASE).reviewer_totals(), n
    )


def least_helpful_reviewers_cc(
    spark: SparkSession, source: Source, n: int = LONG_LIST
) -> DataFrame:
    """Return the ``n`` least helpful reviewers with a helpful vote, rounding each review's rate to two decimals."""
    return reports.get_least_helpful_reviewers(
        Inputs(spark, source, COMPLETE_CASE).reviewer_totals(), n
    )


def best_selling_products_cc(
    spark: SparkSession, source: Source, n: int = LONG_LIST
) -> DataFrame:
    """Return the ``n`` products with the best sales rank, excluding missing ranks."""
    return reports.get_best_selling_products(
        Inputs(spark, source, COMPLETE_CASE).catalog(), n, COMPLETE_CASE
    )


def best_selling_brands_cc(
    spark: SparkSession, source: Source, n: int = SHORT_LIST
) -> DataFrame:
    """Return the ``n`` brands with the best mean sales rank, excluding missing ranks."""
    ranks = compute_brand_mean_ranks(
        Inputs(spark, source, COMPLETE_CASE).catalog(), COMPLETE_CASE
    )
    return reports.get_best_selling_brands(ranks, n, COMPLETE_CASE)


def product_rating_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all reviewed products by mean rating and review count."""
    return reports.rank_products_by_rating(Inputs(spark, source).product_totals())


def ranking_reports_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute the ten reports, export each as a CSV file, and return them as one table."""
    inputs = Inputs(spark, source)
    report_dfs = reports.build_all_reports(inputs.reviews(), inputs.catalog())
    reports.export_reports(report_dfs, output or new_scratch_path(spark, "reports"))
    return reports.union_reports(report_dfs)


def complete_case_reports_run(spark: SparkSession, source: Source) -> DataFrame:
    """Print both input schemas and the ten complete-case reports, and return the reports as one table."""
    inputs = Inputs(spark, source, COMPLETE_CASE)
    inputs.reviews().printSchema()
    inputs.meta().printSchema()
    report_dfs = reports.build_all_reports(
        inputs.reviews(), inputs.catalog(), COMPLETE_CASE
    )
    for name, report in report_dfs.items():
        print(name)
        report.show(reports.REPORT_LAYOUTS[name].rows, truncate=False)
    return reports.union_reports(report_dfs)


def dashboard_sheets(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_rank: float | None = None,
    max_rank: float | None = None,
) -> DataFrame:
    """Refresh the ten CSV reports, read them back with explicit schemas, and build the dashboard sheets."""
    folder = output or new_scratch_path(spark, "reports")
    ranking_reports_export(spark, source, folder)
    return exported_dashboard(spark, folder, min_rank=min_rank, max_rank=max_rank)


def exported_dashboard(
    spark: SparkSession,
    export: str,
    previous: str | None = None,
    min_rank: float | None = None,
    max_rank: float | None = None,
) -> DataFrame:
    """Build the dashboard sheets from exported reports only, optionally comparing them with a ``previous`` export."""

    def load_sheets(folder: str) -> DataFrame:
        return dashboard.build_sheets(
            dashboard.read_reports(spark, folder), min_rank, max_rank
        )

    return (
        load_sheets(export)
        if previous is None
        else dashboard.compare_with_previous(load_sheets(export), load_sheets(previous))
    )


def dashboard_refresh_run(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    export: str | None = None,
    previous: str | None = None,
    review_files: str | None = None,
    dump_files: str | None = None,
    min_rank: float | None = None,
    max_rank: float | None = None,
) -> DataFrame:
    """Upsert new reviews and products, re-export the ten reports, and compare each sheet with the previous export.

    The merged collections are saved in ``store``. New records come from ``review_files`` and ``dump_files``,
    defaulting to the database's ``review_lines`` and ``meta_lines``. The export in ``previous`` is left unchanged
    unless a report is missing, in which case it is first regenerated from the pre-upsert collections.
    """
    store, export, previous = (
        folder or new_scratch_path(spark, "refresh")
        for folder in (store, export, previous)
    )
    if files.join_path(export) == files.join_path(previous):
        raise ValueError(
            "The new export needs a folder of its own, so that the previous one is kept."
        )
    steps = [
        lambda: loading.review_lines_upsert(spark, source, store, review_files),
        lambda: loading.catalog_dump_upsert(spark, source, store, dump_files),
    ]
    if not all(
        files.exists(spark, reports.get_report_path(previous, name))
        for name in reports.REPORT_LAYOUTS
    ):
        steps.append(lambda: ranking_reports_export(spark, source, previous))
    run_concurrently(spark, lambda step: step(), steps)

    catalog = clean_products(ingest.catalog_table(spark, store).read())
    reports.export_reports(
        reports.build_all_reports(ingest.reviews_table(spark, store).read(), catalog),
        export,
    )
    return exported_dashboard(spark, export, previous, min_rank, max_rank)


def brand_rank_range(
    spark: SparkSession,
    source: Source,
    low: float | None = 1_000,
    high: float | None = 100_000,
) -> DataFrame:
    """Return all brands whose mean sales rank is between the optional ``low`` and ``high`` bounds."""
    return dashboard.filter_brands_by_rank(Inputs(spark, source).catalog(), low, high)
