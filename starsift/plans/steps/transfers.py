"""Steps that read collections and raw dump lines, and export collections and individual reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift import files, schemas
from starsift.analysis.ingest import meta_fields
from starsift.analysis.reports import REPORT_LAYOUTS, export_reports, get_report_path
from starsift.functions.catalog import category_rank
from starsift.plans import rankings
from starsift.scratch import new_scratch_path
from starsift.sources import database, lines, report_csv
from starsift.sources.database import Source
from starsift.sources.literal_lines import parse_literal_lines


def read_collection(
    spark: SparkSession,
    source: Source,
    name: str = "reviews",
    schema: str | None = None,
) -> DataFrame:
    """Read a collection with its declared schema or a ``schema`` override; pass ``inferred`` to infer the schema."""
    return database.read_collection(spark, source, name, schema=schema)


def ingest_literal_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the main product fields from each dump line, keeping rejected lines in the ``error`` column."""
    fields = meta_fields("asin", "title", "brand", "description", "price", "salesRank")
    parsed = parse_literal_lines(
        database.read_collection(spark, source, "meta_lines", spread=True), fields
    )
    sales_rank = category_rank(category=database.as_database(source).category)
    return parsed.withColumn("salesRank", sales_rank).withColumnRenamed(
        "salesRank", "sales_rank"
    )


def write_json_lines(
    spark: SparkSession,
    source: Source,
    name: str = "reviews",
    output: str | None = None,
) -> DataFrame:
    """Export a collection as strict JSON Lines and read it back."""
    path = files.join_path(output or new_scratch_path(spark, "export"), f"{name}.json")
    lines.write_json_lines(database.read_collection(spark, source, name), path)
    return spark.read.json(path, schemas.COLLECTIONS[name], mode="FAILFAST")


def export_report_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export only the best-rated brands report as CSV and read it back."""
    return _export_and_read_report(
        rankings.best_rated_brands(spark, source), "df_6", output
    )


def read_report_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Refresh the best-selling products CSV and read it with its declared schema, as the dashboard does."""
    return _export_and_read_report(
        rankings.best_selling_products(spark, source), "df_9", output
    )


def _export_and_read_report(
    report: DataFrame, name: str, output: str | None
) -> DataFrame:
    output_dir = output or new_scratch_path(report.sparkSession, "reports")
    export_reports({name: report}, output_dir)
    return report_csv.read_report_csv(
        report.sparkSession,
        get_report_path(output_dir, name),
        REPORT_LAYOUTS[name].schema,
    )
