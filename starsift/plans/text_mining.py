"""Jobs that extract keywords and complaint phrases from listings and reviews.

Single-product jobs accept an ``asin`` and default to the most-reviewed product in the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.analysis import complaints, keywords
from starsift.analysis.complaints import PHRASE_LENGTH
from starsift.analysis.keywords import WORD_CLOUD_SIZE
from starsift.operators.tokens import tag_tokens, token_rows
from starsift.plans.inputs import Inputs
from starsift.plans.segmentation import top_product_segments
from starsift.sources.database import Source


def review_tokens(spark: SparkSession, source: Source) -> DataFrame:
    """Return each review's cleaned tokens with their positions."""
    inputs = Inputs(spark, source)
    return token_rows(
        keywords.tokenize_reviews(inputs.reviews(spread=True), inputs.stop_words()),
        ["_id"],
    )


def tagged_product_tokens(spark: SparkSession, source: Source) -> DataFrame:
    """Tokenize each product's title and description, and add part-of-speech tags."""
    inputs = Inputs(spark, source)
    tokenized_listings = keywords.tokenize_listings(
        inputs.catalog(), inputs.stop_words()
    )
    return tag_tokens(token_rows(tokenized_listings, ["asin"]), inputs.lexicon())


def review_word_cloud(
    spark: SparkSession, source: Source, n: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Compute word cloud weights for the ``n`` most frequent nouns across all reviews."""
    inputs = Inputs(spark, source)
    return keywords.build_review_word_cloud(
        inputs.reviews(spread=True), inputs.stop_words(), inputs.lexicon(), n
    )


def review_collocations(
    spark: SparkSession, source: Source, n: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Find word pairs that co-occur in reviews far more often than expected by chance."""
    inputs = Inputs(spark, source)
    return keywords.find_review_collocations(
        inputs.reviews(spread=True), inputs.stop_words(), n
    )


def segment_keywords(
    spark: SparkSession,
    source: Source,
    cluster: int | None = None,
    n: int = WORD_CLOUD_SIZE,
) -> DataFrame:
    """Return the most frequent listing nouns per segment of the most-reviewed products, or for one ``cluster``."""
    inputs = Inputs(spark, source)
    segments = top_product_segments(spark, source)
    top_keywords = keywords.extract_cluster_keywords(
        segments, inputs.meta(), inputs.stop_words(), inputs.lexicon(), cluster, n
    )
    return keywords.with_member_lists(top_keywords, segments)


def brand_keywords(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Return the most frequent nouns in each brand's product titles and descriptions."""
    inputs = Inputs(spark, source)
    return keywords.extract_brand_keywords(
        inputs.products(), inputs.stop_words(), inputs.lexicon(), n
    )


def product_feature_terms(
    spark: SparkSession,
    source: Source,
    asin: str | None = None,
    n: int = WORD_CLOUD_SIZE,
) -> DataFrame:
    """Extract a product's advertised features, defined as the most frequent nouns and adjectives in its listing."""
    inputs = Inputs(spark, source)
    return keywords.product_feature_terms(
        inputs.reviews(),
        inputs.catalog(),
        inputs.stop_words(),
        inputs.lexicon(),
        inputs.chosen_product(asin),
        n,
    )


def advertised_feature_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each product's ratings between reviews that mention an advertised feature and those that do not."""
    inputs = Inputs(spark, source)
    return keywords.compare_advertised_feature_ratings(
        inputs.reviews(spread=True),
        inputs.catalog(),
        inputs.stop_words(),
        inputs.lexicon(),
    )


def polarity_term_contrast(
    spark: SparkSession, source: Source, min_reviews: int = 10
) -> DataFrame:
    """Find the terms that distinguish bad reviews from good reviews."""
    inputs = Inputs(spark, source)
    return keywords.compare_terms_by_polarity(
        inputs.reviews(spread=True), inputs.stop_words(), min_reviews
    )


def helpful_negative_reviews(
    spark: SparkSession, source: Source, asin: str | None = None
) -> DataFrame:
    """Return a product's negative reviews with at least one helpful vote."""
    inputs = Inputs(spark, source)
    return complaints.get_product_complaints(
        inputs.reviews(), inputs.meta(), inputs.chosen_product(asin)
    )


def product_complaint_phrases(
    spark: SparkSession,
    source: Source,
    asin: str | None = None,
    words: int = PHRASE_LENGTH,
) -> DataFrame:
    """Count the phrases in a product's helpful negative reviews to identify its issues."""
    stop_words = Inputs(spark, source).stop_words()
    return complaints.count_complaint_phrases(
        helpful_negative_reviews(spark, source, asin), stop_words, words
    )


def complaint_phrases_by_product(
    spark: SparkSession, source: Source, n: int = 10, words: int = PHRASE_LENGTH
) -> DataFrame:
    """Return the ``n`` most frequent complaint phrases for each product."""
    inputs = Inputs(spark, source)
    return complaints.get_top_complaint_phrases(
        inputs.reviews(spread=True), inputs.meta(), inputs.stop_words(), n, words
    )


def approx_frequent_complaints(
    spark: SparkSession, source: Source, share: float = 1e-4
) -> DataFrame:
    """Find the most frequent complaint phrases across all products, using approximate counts with bounded error."""
    inputs = Inputs(spark, source)
    return complaints.find_frequent_complaint_phrases(
        inputs.reviews(spread=True), inputs.stop_words(), share
    )


def review_five_gram_counts(
    spark: SparkSession, source: Source, min_occurrences: int = 2
) -> DataFrame:
    """Count the 5-grams that appear at least ``min_occurrences`` times across all reviews."""
    inputs = Inputs(spark, source)
    return complaints.find_recurring_phrases(
        inputs.reviews(spread=True), inputs.stop_words(), 5, min_occurrences
    )


def missing_feature_terms(
    spark: SparkSession, source: Source, n: int = 10
) -> DataFrame:
    """Find nouns that appear in each product's complaints but not in its listing."""
    inputs = Inputs(spark, source)
    return complaints.find_missing_feature_terms(
        inputs.reviews(spread=True),
        inputs.meta(),
        inputs.stop_words(),
        inputs.lexicon(),
        n,
    )
