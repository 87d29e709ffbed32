"""Convert catalogue dump files to strict JSON Lines as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, isnotnull

from starsift import files
from starsift.analysis.ingest import QUARANTINE, RECORDS, meta_fields
from starsift.frames import create_literal_df
from starsift.sources.json_lines import typed_fields
from starsift.sources.lines import write_lines
from starsift.sources.literal_lines import with_json_record
from starsift.streaming.runner import AVAILABLE_NOW, StreamingJob, Pace, start

LEDGER = "ledger"
LEDGER_SCHEMA = "file_name string, asin string, accepted bigint, rejected bigint"


def convert_dumps(
    lines: DataFrame, output: str, config: Pace = AVAILABLE_NOW
) -> StreamingJob:
    """Write each ``(file_name, line)`` row exactly once, as JSON to ``output/records`` or verbatim to quarantine.

    Both sinks use one directory per batch, which is overwritten on replay. After writing its lines, each batch records
    their counts in a ledger, so :func:`converted_files` can return the result without rescanning the records.
    """
    spark = lines.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = isnotnull("record")
        batch_dir = f"batch={batch_id}"
        write_lines(
            batch_df.filter(is_accepted),
            "record",
            files.join_path(output, RECORDS, batch_dir),
        )
        write_lines(
            batch_df.filter(~is_accepted),
            "line",
            files.join_path(output, QUARANTINE, batch_dir),
        )
        by_product = typed_fields(batch_df, "record", meta_fields("asin")).groupBy(
            "file_name", "asin"
        )
        ledger = by_product.agg(
            count_if(is_accepted).alias("accepted"),
            count_if(~is_accepted).alias("rejected"),
        )
        ledger.write.parquet(
            files.join_path(output, LEDGER, batch_dir), mode="overwrite"
        )

    # Gzip files are not splittable, so repartition to parallelise parsing, which costs far more than decompression.
    repartitioned = lines.select("file_name", "line").repartition(
        spark.sparkContext.defaultParallelism
    )
    query = start(
        with_json_record(repartitioned), output, "append", write_batch, config
    )
    return StreamingJob([query], partial(converted_files, spark, output))


def converted_files(spark: SparkSession, output: str) -> DataFrame:
    """Return running counts of ``accepted`` and ``rejected`` lines and distinct accepted ``products`` per file."""
    ledger_dir = files.join_path(output, LEDGER)
    if files.exists(spark, ledger_dir):
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)
    else:
        ledger = create_literal_df(spark, [], LEDGER_SCHEMA)
    return ledger.groupBy("file_name").agg(
        F.sum("accepted").alias("accepted"),
        F.sum("rejected").alias("rejected"),
        count_distinct("asin").alias("products"),
    )
