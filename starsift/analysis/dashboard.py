"""Dashboard datasets: one bar chart for each published report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, row_number, when

from starsift.analysis.prepare import has_brand
from starsift.analysis.reports import REPORT_LAYOUTS, get_report_path, union_reports
from starsift.functions.numbers import rounded_sort_key
from starsift.operators.aggregates import unique_value_or_null, summarize, in_range
from starsift.sources.report_csv import read_report_csv

# Charts are sorted by the first measure in descending order unless listed here.
SORTED_BY_SECOND_MEASURE = ("df_5", "df_6", "df_7")
SORTED_ASCENDING = ("df_8", "df_9", "df_10")

RANGE_FILTERED_SHEET = "df_10"


def read_reports(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the ten published CSV reports into one DataFrame of ``(report, entity, measure_1, measure_2)``."""
    reports = {
        name: read_report_csv(
            spark, get_report_path(report_dir, name), REPORT_LAYOUTS[name].schema
        )
        for name in REPORT_LAYOUTS
    }
    return union_reports(reports)


def build_sheets(
    reports: DataFrame, min_rank: float | None = None, max_rank: float | None = None
) -> DataFrame:
    """Rank each sheet's bars in display order. The bounds filter the best-selling brands sheet by mean sales rank."""
    sheet = col("sheet")
    measure_1 = rounded_sort_key("measure_1")
    measure_2 = rounded_sort_key("measure_2")
    bars = summarize(
        reports.withColumnRenamed("report", "sheet"),
        ["sheet", "entity"],
        ["measure_1", "measure_2"],
    )
    visible_bars = bars.filter(
        (sheet != RANGE_FILTERED_SHEET) | in_range("measure_1", min_rank, max_rank)
    )
    measure = when(sheet.isin(*SORTED_BY_SECOND_MEASURE), measure_2).otherwise(
        measure_1
    )
    sort_key = when(sheet.isin(*SORTED_ASCENDING), measure).otherwise(-measure)
    position = row_number().over(
        Window.partitionBy("sheet").orderBy(sort_key.asc_nulls_last(), "entity")
    )
    return visible_bars.select(
        "sheet", position.alias("place"), "entity", "measure_1", "measure_2", "records"
    )


def compare_with_previous(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Add each entity's position and measures from the ``previous`` sheets, if any, to the ``current`` sheets."""
    value_columns = ("place", "measure_1", "measure_2")
    previous_values = previous.select(
        [
            col(name).alias(f"previous_{name}")
            for name in ("sheet", "entity", *value_columns)
        ]
    )
    join_condition = [
        col(name).eqNullSafe(col(f"previous_{name}")) for name in ("sheet", "entity")
    ]
    return current.join(previous_values, join_condition, "left").drop(
        "records", "previous_sheet", "previous_entity"
    )


def filter_brands_by_rank(
    catalog: DataFrame, min_rank: float | None = None, max_rank: float | None = None
) -> DataFrame:
    """Filter all brands in a cleaned catalog, not just the published ones, by mean sales rank."""
    brands = (
        catalog.filter(has_brand())
        .groupBy("brand")
        .agg(
            avg("sales_rank").alias("sales_rank_mean"),
            count("*").alias("products"),
            unique_value_or_null("asin").alias("only_asin"),
        )
    )
    return brands.filter(in_range("sales_rank_mean", min_rank, max_rank))
