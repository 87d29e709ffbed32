"""Identify product issues from complaints, defined as negative reviews with at least one helpful vote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    lit,
    pmod,
    split,
    xxhash64,
)

from starsift.analysis.keywords import (
    REVIEW_TEXT_COLUMNS,
    tokenize_listings,
    tokenize_reviews,
)
from starsift.analysis.prepare import get_latest_products
from starsift.functions.reviews import helpful_pos, is_complaint
from starsift.functions.text import ascii_lower
from starsift.operators.joins import HotKeys, lookup_join
from starsift.operators.terms import count_terms, frequent_terms, top_terms
from starsift.operators.tokens import (
    COMMON_NOUNS,
    StopWords,
    distinct_token_rows,
    filter_by_tag,
    phrase_rows,
    phrase_span_rows,
    tag_tokens,
)
from starsift.scratch import drop_materialized, materialize
from starsift.session import get_shuffle_partitions

PHRASE_LENGTH = 5

# Sample 1 in N reviews to decide how to partition phrases. This only affects load balancing, never the counts.
BALANCING_SAMPLE_FACTOR = 64
SPANS_PER_TASK = 500_000


def get_most_reviewed_asin(reviews: DataFrame, meta: DataFrame) -> str | None:
    """Return the most reviewed catalog ASIN, breaking ties by smallest ASIN, or None if the catalog is empty.

    The value is collected to the driver so that filters on it are pushed down as a literal and can skip whole files.
    """
    counts = (
        meta.select("asin")
        .dropna()
        .distinct()
        .join(reviews.groupBy("asin").count(), "asin", "left")
    )
    top_row = counts.orderBy(desc("count"), "asin").first()
    return top_row.asin if top_row else None


def get_catalog_complaints(reviews: DataFrame, meta: DataFrame) -> DataFrame:
    """Return complaints about products that exist in the catalog."""
    columns = (
        "_id",
        "asin",
        "reviewerID",
        "overall",
        "helpful_pos",
        *REVIEW_TEXT_COLUMNS,
    )
    complaints = (
        reviews.filter(is_complaint())
        .withColumn("helpful_pos", helpful_pos())
        .select(*columns)
    )
    return lookup_join(
        complaints, meta.select("asin").distinct(), "asin", ["_id"], "left_semi"
    ).select(*columns)


def get_product_complaints(
    reviews: DataFrame, meta: DataFrame, asin: str | None
) -> DataFrame:
    """Return complaints about one product. The result is empty if the product is not in the catalog."""
    matches_asin = col("asin") == lit(asin)
    return get_catalog_complaints(
        reviews.filter(matches_asin), meta.filter(matches_asin).limit(1)
    )


def count_complaint_phrases(
    complaints: DataFrame, stop_words: StopWords, phrase_length: int = PHRASE_LENGTH
) -> DataFrame:
    """Count complaint phrases per product, returning ``(asin, phrase, occurrences)``."""
    return count_terms(
        phrase_rows(tokenize_reviews(complaints, stop_words), ["asin"], phrase_length),
        ["asin"],
        "phrase",
    )


def get_top_complaint_phrases(
    reviews: DataFrame,
    meta: DataFrame,
    stop_words: StopWords,
    n: int = 10,
    phrase_length: int = PHRASE_LENGTH,
) -> DataFrame:
    """Return the ``n`` most frequent complaint phrases for each catalog product."""
    phrases = count_complaint_phrases(
        reviews.filter(is_complaint()).dropna(subset="asin"), stop_words, phrase_length
    )
    return _filter_to_catalog(top_terms(phrases, n, ["asin"], "phrase"), meta)


def find_frequent_complaint_phrases(
    reviews: DataFrame,
    stop_words: StopWords,
    share: float,
    phrase_length: int = PHRASE_LENGTH,
) -> DataFrame:
    """Find phrases that make up at least ``share`` of all complaint phrases, with estimated counts."""
    phrases = phrase_rows(
        tokenize_reviews(reviews.filter(is_complaint()), stop_words), [], phrase_length
    )
    return frequent_terms(phrases, "phrase", share).withColumnRenamed(
        "total", "total_phrases"
    )


def find_recurring_phrases(
    reviews: DataFrame,
    stop_words: StopWords,
    phrase_length: int = PHRASE_LENGTH,
    min_occurrences: int = 2,
) -> DataFrame:
    """Find recurring phrases across all reviews, with the number of distinct ``products`` for each.

    Phrases are shuffled once, as spans, and counted within each partition. Skewed ``core`` keys are salted by
    product, so both the occurrence count and the distinct product count can be summed across salt buckets.
    """
    sample = reviews.filter(pmod(xxhash64("_id"), lit(BALANCING_SAMPLE_FACTOR)) == 0)
    spans, sampled_spans = (
        phrase_span_rows(tokenize_reviews(df, stop_words), ["asin"], phrase_length)
        for df in (reviews, sample)
    )
    core_counts = materialize(sampled_spans.groupBy("core").count(), "phrase-cores")
    estimated_spans = BALANCING_SAMPLE_FACTOR * (
        core_counts.agg(F.sum("count")).first()[0] or 0
    )
    hot_keys = HotKeys.from_counts(core_counts, "core").pieces.toDF("core", "pieces")
    drop_materialized(core_counts)

    salt = pmod(F.hash("asin"), col("pieces")).alias("piece")
    salted = spans.join(broadcast(hot_keys), "core", "left").select(
        *spans.columns, salt
    )
    num_partitions = max(
        get_shuffle_partitions(reviews.sparkSession), estimated_spans // SPANS_PER_TASK
    )
    # Drop ``core`` before the shuffle: hashes do not compress, while the partition ID is constant per shuffle block.
    assigned = salted.select(
        pmod(F.hash("core", "piece"), lit(num_partitions)).alias("task"),
        "piece",
        "asin",
        "stretch",
    )
    partitioned = assigned.repartitionById(num_partitions, "task").withColumn(
        "tokens", split("stretch", " ")
    )
    phrases = phrase_rows(
        partitioned, ["task", "piece", "asin"], phrase_length
    ).groupBy("task", "piece", "phrase")
    counts = phrases.agg(
        count("*").alias("occurrences"), count_distinct("asin").alias("products")
    )

    is_recurring = col("occurrences") >= min_occurrences
    is_partial = col("piece").isNotNull()
    counts = materialize(
        counts.filter(is_recurring | is_partial).drop("task"), "phrase-counts"
    )
    sums = [F.sum(name).alias(name) for name in ("occurrences", "products")]
    merged_counts = (
        counts.filter(is_partial).groupBy("phrase").agg(*sums).filter(is_recurring)
    )
    return counts.filter(~is_partial).drop("piece").unionByName(merged_counts)


def find_missing_feature_terms(
    reviews: DataFrame,
    meta: DataFrame,
    stop_words: StopWords,
    lexicon: DataFrame,
    n: int = 10,
) -> DataFrame:
    """Find each product's top ``n`` common nouns by complaint count that its listing omits (case-insensitive)."""
    complaints = tokenize_reviews(
        reviews.filter(is_complaint()).dropna(subset="asin"), stop_words
    )
    nouns = filter_by_tag(
        tag_tokens(distinct_token_rows(complaints, ["_id", "asin"]), lexicon),
        COMMON_NOUNS,
    )
    listing_tokens = distinct_token_rows(
        tokenize_listings(get_latest_products(meta), stop_words), ["asin"]
    )
    lowercase_token = ascii_lower("token").alias("folded")
    noun_counts = count_terms(nouns, ["asin"]).select("*", lowercase_token)
    # Force a sort-merge join: Spark's size estimate ignores the explode into tokens and could trigger a broadcast.
    listing_terms = listing_tokens.select("asin", lowercase_token).hint("merge")
    missing = noun_counts.join(listing_terms, ["asin", "folded"], "left_anti").drop(
        "folded"
    )
    return _filter_to_catalog(top_terms(missing, n, ["asin"]), meta).withColumnRenamed(
        "occurrences", "complaints"
    )


def _filter_to_catalog(top_rows: DataFrame, meta: DataFrame) -> DataFrame:
    """Drop products that are not in the catalog. Apply this last, when each has only a few rows and no review text.

    Uses an inner join because Spark would push a semi join down to where products still have many rows.
    """
    return top_rows.join(meta.select("asin").distinct(), "asin")
