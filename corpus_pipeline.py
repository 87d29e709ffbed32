"""Corpus pipeline: quality filtering, three deduplication stages, and packing into training sequences.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory. Its result is
written as Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor only recomputes part of one
stage. All stages except the last preserve their input columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift import scratch
from starsift.llm import jobs, line_dedup, packing, quality, simhash, substring_dedup
from starsift.llm.documents import apply_preserving_columns


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return apply_preserving_columns(
        docs, lambda df: quality.apply_quality_rules(df).filter("kept")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. Documents that lose all lines are kept with empty text."""
    return apply_preserving_columns(docs, line_dedup.remove_repeated_runs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest row in each group of near duplicates. Documents with no words form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document. No documents are dropped."""
    return apply_preserving_columns(docs, substring_dedup.remove_repeated_passages)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs, sequence and offset. Empty text yields one end token."""
    chunks = packing.tokenize_and_chunk(
        docs.select("doc_id", "text"), jobs.get_vocabulary_path(jobs.WORD_VOCABULARY)
    )
    return packing.pack_pieces(chunks)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = jobs.read_table(spark, sf_dir)
    with scratch.prompt_shuffle_cleanup(spark):
        for name, stage in STAGES:
            previous_docs, docs = docs, scratch.materialize(
                stage(spark, docs, sf_dir), name
            )
            scratch.drop_materialized(previous_docs)
    return docs
