"""Text processing steps: cleaning, tokenization, part-of-speech tagging and term counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.analysis import keywords
from starsift.analysis.complaints import PHRASE_LENGTH
from starsift.analysis.keywords import WORD_CLOUD_SIZE, REVIEW_TEXT_COLUMNS
from starsift.functions import text
from starsift.operators import terms, tokens
from starsift.plans.inputs import Inputs
from starsift.plans.steps.scoring import kmeans_clusters
from starsift.plans.text_mining import tagged_product_tokens
from starsift.sources.database import Source


def concat_text(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate each review's summary and body into one text column."""
    return (
        Inputs(spark, source)
        .reviews()
        .select("_id", text.concat_text(*REVIEW_TEXT_COLUMNS).alias("text"))
    )


def strip_markup(spark: SparkSession, source: Source) -> DataFrame:
    """Strip HTML tags from each review's text."""
    return concat_text(spark, source).withColumn("text", text.strip_markup("text"))


def strip_punctuation(spark: SparkSession, source: Source) -> DataFrame:
    """Strip HTML tags and punctuation from each review's text."""
    return strip_markup(spark, source).withColumn(
        "text", text.strip_punctuation("text")
    )


def tokenize(spark: SparkSession, source: Source) -> DataFrame:
    """Tokenize each review, keeping stop words."""
    return strip_punctuation(spark, source).select(
        "_id", text.tokenize("text").alias("tokens")
    )


def remove_stopwords(spark: SparkSession, source: Source) -> DataFrame:
    """Tokenize each review and remove stop words."""
    inputs = Inputs(spark, source)
    return keywords.tokenize_reviews(
        inputs.reviews(spread=True), inputs.stop_words()
    ).select("_id", "tokens")


def word_ngrams(
    spark: SparkSession, source: Source, words: int = PHRASE_LENGTH
) -> DataFrame:
    """Extract all n-grams of length ``words`` from each review's tokens."""
    return tokens.phrase_rows(remove_stopwords(spark, source), ["_id"], words)


def clean_tokens(spark: SparkSession, source: Source) -> DataFrame:
    """Return each listing's cleaned tokens with their positions."""
    inputs = Inputs(spark, source)
    return tokens.token_rows(
        keywords.tokenize_listings(inputs.catalog(), inputs.stop_words()), ["asin"]
    )


def tag_tokens(spark: SparkSession, source: Source) -> DataFrame:
    """Return the review vocabulary with each term's count and part-of-speech tag."""
    inputs = Inputs(spark, source)
    term_counts = keywords.count_review_terms(
        inputs.reviews(spread=True), inputs.stop_words()
    )
    return tokens.tag_tokens(term_counts, inputs.lexicon())


def filter_by_tag(spark: SparkSession, source: Source) -> DataFrame:
    """Filter listing tokens to common nouns and adjectives."""
    return tokens.filter_by_tag(
        tagged_product_tokens(spark, source), tokens.COMMON_NOUNS + tokens.ADJECTIVES
    )


def top_terms(
    spark: SparkSession, source: Source, n: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the ``n`` most frequent terms across all reviews, regardless of part of speech."""
    inputs = Inputs(spark, source)
    return terms.top_terms(
        keywords.count_review_terms(inputs.reviews(spread=True), inputs.stop_words()), n
    )


def term_weights(
    spark: SparkSession, source: Source, n: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Compute word cloud weights for the ``n`` most frequent terms across all listings."""
    inputs = Inputs(spark, source)
    return terms.term_weights(
        keywords.count_listing_terms(inputs.catalog(), inputs.stop_words()), n
    )


def cluster_keywords(
    spark: SparkSession,
    source: Source,
    cluster: int | None = None,
    n: int = WORD_CLOUD_SIZE,
) -> DataFrame:
    """Return the most frequent nouns in each cluster of the full catalog, optionally filtered to one ``cluster``."""
    inputs = Inputs(spark, source)
    segments = kmeans_clusters(spark, source)
    return keywords.extract_cluster_keywords(
        segments, inputs.meta(), inputs.stop_words(), inputs.lexicon(), cluster, n
    )
