"""Find recurring topics in complaints by clustering their sentences.

A complaint often lists several faults, but each sentence covers one, so each sentence is assigned one topic by
spherical k-means over its hashed words. Only words over-represented in bad reviews are used; otherwise the topics would
reflect product types rather than problems. The vocabulary stays in a DataFrame, so it can be of any size.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    length,
    lit,
    lower,
    min_by,
    posexplode_outer,
    size,
    sort_array,
    struct,
)

from starsift.analysis.complaints import get_catalog_complaints
from starsift.analysis.keywords import REVIEW_TEXT_COLUMNS, compare_terms_by_polarity
from starsift.functions.text import split_sentences, words
from starsift.models.terms import store_examples, term_buckets
from starsift.operators.clustering import fit_until_converged
from starsift.operators.joins import lookup_join
from starsift.operators.ranking import top_k_per_group
from starsift.operators.sampling import repartition_deterministically
from starsift.operators.terms import count_terms
from starsift.operators.tokens import StopWords
from starsift.scratch import materialize
from starsift.session import run_concurrently

TOPICS = 12
TERMS_PER_TOPIC = 6
SEED = 10
STARTS = 4

MIN_BAD_LIFT = 1.5
WORD_BUCKETS = 1 << 14

NO_TOPIC = {"topic": -1, "terms": "no theme"}


def complaint_topics(
    reviews: DataFrame,
    meta: DataFrame,
    stop_words: StopWords,
    topics: int = TOPICS,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per topic and affected catalogue product.

    ``terms`` holds the topic's most distinctive words, and ``example`` is a sentence containing the most of them.
    ``complaints`` counts the product's complaints on the topic, and ``product_share`` is their share of its total.
    A complaint can have several topics. Complaints with no vocabulary words are counted under topic -1, ``no theme``,
    so every complaint is counted at least once.
    """
    reviews = reviews.withColumns({name: lower(name) for name in REVIEW_TEXT_COLUMNS})
    vocabulary = (
        compare_terms_by_polarity(reviews, stop_words)
        .filter(col("bad_lift") >= MIN_BAD_LIFT)
        .select("token")
    )
    sentences = get_catalog_complaints(reviews, meta).select(
        "_id",
        "asin",
        posexplode_outer(split_sentences(*REVIEW_TEXT_COLUMNS)).alias("pos", "text"),
    )
    vocabulary, sentences = run_concurrently(
        reviews.sparkSession, materialize, [vocabulary, sentences]
    )
    matched_tokens = lookup_join(
        sentences.withColumn("token", explode(words("text"))),
        vocabulary,
        "token",
        ["_id", "pos"],
    )
    sentence_tokens = matched_tokens.groupBy(*sentences.columns).agg(
        collect_set("token").alias("tokens")
    )
    sentence_topics = materialize(_with_topic(sentence_tokens, topics, seed), "themes")

    mentions = sentences.select("_id", "asin").unionByName(
        sentence_topics.select("_id", "asin", "topic"), allowMissingColumns=True
    )
    complaints = mentions.groupBy("_id", "asin").agg(
        collect_set("topic").alias("topics")
    )
    by_topic_product = complaints.select(
        "asin", explode_outer("topics").alias("topic")
    ).groupBy("topic", "asin")
    product_totals = complaints.groupBy("asin").agg(count("*").alias("all_complaints"))
    shares = by_topic_product.agg(count("*").alias("complaints")).join(
        product_totals, "asin"
    )
    shares = shares.withColumn(
        "product_share", col("complaints") / col("all_complaints")
    )
    labelled = shares.join(
        broadcast(_build_topic_labels(sentence_topics)), "topic", "left"
    ).fillna(NO_TOPIC)
    return labelled.select(
        "topic", "terms", "example", "asin", "complaints", "product_share"
    )


def _with_topic(sentence_tokens: DataFrame, topics: int, seed: int) -> DataFrame:
    """Assign each sentence a ``topic`` using the lowest-cost model from several full-batch k-means runs."""
    hashed = sentence_tokens.withColumn(
        "buckets", term_buckets("tokens", "word", WORD_BUCKETS)
    )
    vectors = store_examples(hashed, "complaint-sentences", WORD_BUCKETS)
    if topics == 1 or not (num_sentences := vectors.count()):
        return vectors.drop("features").withColumn("topic", lit(0))
    training = (
        repartition_deterministically(vectors, ["_id", "pos"], num_sentences)
        .select("features")
        .persist()
    )

    def fit(run_index: int) -> KMeansModel:
        kmeans = KMeans(
            k=topics,
            seed=seed + run_index,
            distanceMeasure="cosine",
            initSteps=5,
            predictionCol="topic",
        )
        return fit_until_converged(kmeans, training)

    try:
        models = run_concurrently(sentence_tokens.sparkSession, fit, range(STARTS))
    finally:
        training.unpersist()
    return (
        min(
            models,
            key=lambda model: round(model.summary.trainingCost / num_sentences, 9),
        )
        .transform(vectors)
        .drop("features")
    )


def _build_topic_labels(sentence_topics: DataFrame) -> DataFrame:
    """Return ``(topic, terms, example)`` per topic, favouring words frequent in the topic and rare elsewhere."""
    counts = count_terms(
        sentence_topics.select("topic", explode("tokens").alias("token")), ["topic"]
    )
    weight = col("occurrences") ** 2 / F.sum("occurrences").over(
        Window.partitionBy("token")
    )
    top_terms = top_k_per_group(
        counts.withColumn("weight", weight),
        ["topic"],
        [desc("weight"), "token"],
        TERMS_PER_TOPIC,
    )
    topic_terms = top_terms.groupBy("topic").agg(
        sort_array(collect_list(struct("place", "token")))["token"].alias("best")
    )
    example_sort_key = struct(
        -size(array_intersect("tokens", "best")), length("text"), "text"
    )
    by_topic = sentence_topics.join(broadcast(topic_terms), "topic").groupBy(
        "topic", array_join("best", " ").alias("terms")
    )
    return by_topic.agg(min_by("text", example_sort_key).alias("example"))
