"""Jobs that train a model and apply it to the whole collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.analysis.keywords import (
    WORD_CLOUD_SIZE,
    PRODUCT_SCOPE,
    extract_contextual_feature_terms,
    extract_contextual_keywords,
)
from starsift.frames import create_literal_df
from starsift.models import (
    adjusted_ratings,
    helpfulness,
    polarity,
    prices,
    recommendations,
    tagger,
    topics,
)
from starsift.models.holdout import is_held_out
from starsift.plans.inputs import Inputs
from starsift.plans.segmentation import top_product_segments
from starsift.scratch import new_scratch_path
from starsift.session import run_concurrently
from starsift.sources.database import Source, read_collection


def reviewer_adjusted_ratings(
    spark: SparkSession, source: Source, penalty: float = adjusted_ratings.PENALTY
) -> DataFrame:
    """Compute product ratings adjusted for reviewer bias and low review counts."""
    return adjusted_ratings.adjusted_ratings(Inputs(spark, source).reviews(), penalty)


def context_tagger(spark: SparkSession, source: Source) -> DataFrame:
    """Train a context-aware part-of-speech tagger and tag all sentences."""
    return tagger.tag_all_sentences(
        read_collection(spark, source, "tagged_sentences", spread=True)
    )


def context_feature_terms(
    spark: SparkSession, source: Source, n: int = 10, model: str | None = None
) -> DataFrame:
    """Extract each product's advertised features using the trained part-of-speech tagger instead of the lexicon.

    The tagger is loaded from ``model``, or trained and saved there if it does not exist.
    """
    inputs = Inputs(spark, source)
    return extract_contextual_feature_terms(
        inputs.products(),
        inputs.stop_words(),
        _load_or_train_tagger(spark, source, model).tag,
        n,
    )


def context_segment_keywords(
    spark: SparkSession,
    source: Source,
    asin: str | None = None,
    cluster: int | None = None,
    n: int = WORD_CLOUD_SIZE,
    model: str | None = None,
) -> DataFrame:
    """Extract keywords for one product and for each segment of the most-reviewed products (or only ``cluster``).

    The context-aware tagger is loaded from ``model``, or trained and saved there if it does not exist.
    """
    inputs = Inputs(spark, source)
    steps = (
        lambda: _load_or_train_tagger(spark, source, model),
        lambda: top_product_segments(spark, source),
        lambda: inputs.chosen_product(asin),
    )
    pos_tagger, segments_df, target_asin = run_concurrently(
        spark, lambda step: step(), steps
    )
    selected_df = (
        segments_df
        if cluster is None
        else segments_df.filter(col("cluster") == cluster)
    )
    scopes_df = create_literal_df(
        spark, [(PRODUCT_SCOPE, target_asin)], "scope string, asin string"
    )
    scopes_df = scopes_df.union(
        selected_df.select(col("cluster").cast("string"), "asin")
    )
    return extract_contextual_keywords(
        scopes_df, inputs.meta(), inputs.stop_words(), pos_tagger.tag, n
    )


def review_polarity_model(spark: SparkSession, source: Source) -> DataFrame:
    """Train a binary sentiment classifier on review text alone and score all reviews."""
    return polarity.score_polarity(Inputs(spark, source).reviews(spread=True))


def helpfulness_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each review's helpfulness so that reviews without votes do not default to zero."""
    return helpfulness.predict_helpfulness(Inputs(spark, source).reviews())


def price_imputation_model(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing prices from each product's text, brand and categories instead of the catalogue mean."""
    return prices.impute_prices(Inputs(spark, source).products())


def product_recommendations(
    spark: SparkSession, source: Source, n: int = 10, hold_out: bool = True
) -> DataFrame:
    """Recommend unreviewed products to reviewers with a positive review. ``hold_out`` excludes the evaluation set."""
    inputs = Inputs(spark, source)
    reviews = inputs.reviews().filter(~is_held_out()) if hold_out else inputs.reviews()
    return recommendations.recommend(reviews, inputs.products(), n)


def complaint_topics(
    spark: SparkSession, source: Source, k: int = topics.TOPICS
) -> DataFrame:
    """Fit a topic model on helpful negative reviews and identify the products each topic affects."""
    inputs = Inputs(spark, source)
    return topics.complaint_topics(
        inputs.reviews(spread=True), inputs.meta(), inputs.stop_words(), k
    )


def _load_or_train_tagger(
    spark: SparkSession, source: Source, model: str | None
) -> tagger.Tagger:
    path = model or new_scratch_path(spark, "tagger")
    if saved_tagger := tagger.Tagger.load(spark, path):
        return saved_tagger
    return tagger.Tagger.train(
        read_collection(spark, source, "tagged_sentences", spread=True)
    ).save(path)
