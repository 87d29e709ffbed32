"""Predefined corpus jobs. Each takes a Spark session and a database with a ``documents`` or ``embeddings`` table.

The jobs return compact per-document reports. Call the operators directly to get the texts, tokens or models.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    equal_null,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from starsift.llm import (
    byte_bpe,
    embedding_dedup,
    language_id,
    packing,
    pitman_yor,
    simhash,
)
from starsift.llm.line_dedup import remove_repeated_runs
from starsift.llm.quality import apply_quality_rules
from starsift.llm.sharding import shard_documents
from starsift.llm.substring_dedup import DedupSettings, remove_repeated_passages
from starsift.sources.database import Source, as_database

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, source: Source, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all its stored columns."""
    database = as_database(source)
    return spark.read.format(database.format).options(**database.address(name)).load()


def get_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the held-out fold, one of ``n_folds``. Null ids are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == 0, lit(True)
    )


def quality_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the default quality rules."""
    too_short_or_repetitive = (col("n_words") < 50) | (
        2 * col("n_repeat_words") > col("n_words")
    )
    return apply_quality_rules(read_table(spark, source)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        too_short_or_repetitive.alias("base_failed"),
        (col("kept") & ~too_short_or_repetitive).alias("kept"),
        "failed_rules",
    )


def byte_bpe_round_trip(
    spark: SparkSession, source: Source, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(get_vocabulary_path(BYTE_VOCABULARY, tokenizers))
    return byte_bpe.round_trip(read_table(spark, source), ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, source: Source, min_run: int = 1) -> DataFrame:
    """Remove runs of lines that appear earlier in the corpus, and report the lines removed from each document."""
    return remove_repeated_runs(read_table(spark, source), min_run)


def balanced_shards(spark: SparkSession, source: Source, shards: int = 40) -> DataFrame:
    """Return a manifest of shards balanced by byte size, with each document's size, checksum, shard and slot."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    return shard_documents(
        read_table(spark, source).withColumn("text_crc32", checksum), shards
    ).select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(
    spark: SparkSession,
    source: Source,
    capacity: int = packing.MAX_SEQUENCE_LENGTH,
    tokenizers: str | None = None,
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = packing.tokenize_and_chunk(
        read_table(spark, source),
        get_vocabulary_path(WORD_VOCABULARY, tokenizers),
        capacity,
    )
    checksums = chunks.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
    )
    return packing.pack_pieces(checksums, capacity)


def substring_dedup(
    spark: SparkSession, source: Source, min_words: int = DedupSettings().min_words
) -> DataFrame:
    """Remove long passages that also appear in an earlier document, and report the passages removed from each."""
    return remove_repeated_passages(read_table(spark, source), DedupSettings(min_words))


def simhash_groups(
    spark: SparkSession, source: Source, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    grouped = simhash.near_duplicates(
        read_table(spark, source), max_distance=max_distance
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def embedding_groups(
    spark: SparkSession,
    source: Source,
    threshold: float = embedding_dedup.COSINE_THRESHOLD,
) -> DataFrame:
    """Return each vector's near-duplicate count and group, based on cosine similarity."""
    grouped = embedding_dedup.find_near_duplicates(
        read_table(spark, source, "embeddings"), threshold
    )
    return grouped.select(
        "vec_id",
        "n_links",
        "component_id",
        equal_null("vec_id", "component_id").alias("kept"),
    )


def language_predictions(spark: SparkSession, source: Source) -> DataFrame:
    """Train a language classifier on 80% of the documents, and predict the language of every document."""
    docs = read_table(spark, source).withColumn("held_out", is_held_out(5))
    model = language_id.fit(docs.filter(~col("held_out")))
    return language_id.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def perplexity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a Pitman-Yor language model to 90% of the documents, and score every document."""
    docs = read_table(spark, source).withColumn("held_out", is_held_out(10))
    model = pitman_yor.fit(docs.filter(~col("held_out")))
    return pitman_yor.score(docs, model).select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        lit(model.fixed.tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )
