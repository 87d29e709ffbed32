"""Classify review text as good or bad using logistic regression on hashed unigrams and bigrams."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, exp, isnotnull, lit, lower, when

from starsift.analysis.keywords import REVIEW_TEXT_COLUMNS
from starsift.functions.reviews import is_bad, is_good
from starsift.functions.text import concat_text, words
from starsift.models.holdout import is_held_out
from starsift.models.terms import (
    fit_to_convergence,
    linear_score,
    pair_buckets,
    store_examples,
    term_buckets,
)

# Regularising the standardised weights keeps the problem well conditioned, so it converges in a few dozen iterations.
PENALTY = 0.1


def score_polarity(reviews: DataFrame) -> DataFrame:
    """Return ``(_id, label, held_out, good_probability)`` for every review, including neutral and unrated ones."""
    label = when(is_good(), 1).when(is_bad(), 0)
    # Keep stop words: bigrams such as "not good" carry much of the signal.
    hashed = (
        reviews.withColumns(
            {
                "label": label,
                "held_out": is_held_out(),
                "text": lower(concat_text(*REVIEW_TEXT_COLUMNS)),
            }
        )
        .withColumn("words", term_buckets(words("text"), "word"))
        .select(
            "_id",
            "label",
            "held_out",
            concat("words", pair_buckets("words")).alias("buckets"),
        )
    )
    examples = store_examples(hashed, "polarity-examples")
    training = examples.filter(isnotnull("label") & ~col("held_out"))
    log_odds = lit(0.0)
    if not training.isEmpty():
        model = fit_to_convergence(
            LogisticRegression(family="binomial", regParam=PENALTY), training, "_id"
        )
        log_odds = linear_score(examples, model)
    return examples.select(
        "_id", "label", "held_out", (1 / (1 + exp(-log_odds))).alias("good_probability")
    )
