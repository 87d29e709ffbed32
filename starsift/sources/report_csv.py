"""Read and write ranked reports as CSV files that round-trip losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift import files
from starsift.scratch import new_scratch_path

# RFC 4180 quoting, as spreadsheets and dashboards expect. Spark's defaults trim spaces and escape with a backslash.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Unquoted empty fields are always read as null. A custom null marker preserves quoted ones as empty strings.
_UNUSED_NULL_MARKER = "\uffff\ufffe"


def write_report_csv(report: DataFrame, path: str, n: int) -> None:
    """Write the top ``n`` rows by ``place`` to a single CSV file at ``path``, so a dashboard can open it by name.

    Row order encodes the ranking, so ``place`` is dropped. An existing export is overwritten only after the new one
    has been fully computed.
    """
    spark = report.sparkSession
    staging_dir = new_scratch_path(report.sparkSession, "report")
    report.orderBy("place").limit(n).drop("place").coalesce(1).write.options(
        **CSV_DIALECT
    ).csv(staging_dir)
    (part_file,) = (
        name for name in files.list_names(spark, staging_dir) if name.endswith(".csv")
    )
    files.copy_file(
        spark,
        files.join_path(staging_dir, part_file),
        files.reserve_output_path(spark, path),
    )


def read_report_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a report with an explicit schema to preserve leading zeros in keys. Fail on a schema mismatch."""
    validation_options = {"mode": "FAILFAST", "enforceSchema": "false"}
    reader = spark.read.options(
        **CSV_DIALECT,
        **validation_options,
        multiLine="true",
        nullValue=_UNUSED_NULL_MARKER,
    )
    return reader.schema(schema).csv(path)
