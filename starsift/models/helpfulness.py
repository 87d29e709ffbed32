"""Predict review helpfulness from rating, length, date, and target-encoded reviewer and product IDs."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log,
    nullif,
    unix_date,
    when,
)

from starsift.functions.dates import utc_day
from starsift.functions.reviews import total_votes, helpful_pos, helpful_rate
from starsift.models.holdout import is_held_out
from starsift.operators.joins import lookup_join
from starsift.scratch import materialize

# Target encoding smoothing: the weight of the global mean for each key, in number of reviews.
PRIOR_REVIEWS = {"reviewerID": 5, "asin": 50}
PENALTY = 1e-3


def predict_helpfulness(reviews: DataFrame) -> DataFrame:
    """Return ``(_id, observed_rate, held_out, predicted_rate)`` for every review, using single-pass linear regression.

    ``observed_rate`` is null unless the vote counts are valid. Votes on held-out reviews are never used for training.
    """
    observed_rate = when(
        (total_votes() > 0) & helpful_pos().between(0, total_votes()), helpful_rate()
    )
    base_features = {
        "rating": when(col("overall").between(1, 5), col("overall")),
        "log_length": log(nullif(length("reviewText"), lit(0))),
        "day": unix_date(utc_day("unixReviewTime")).cast("double"),
    }
    target_cols = {
        "observed_rate": observed_rate,
        "held_out": is_held_out(),
        "label": when(~is_held_out(), observed_rate),
    }
    prepared = reviews.withColumns({**base_features, **target_cols}).select(
        "_id", *PRIOR_REVIEWS, *base_features, *target_cols
    )
    examples = materialize(prepared, "helpfulness-examples")
    means = (
        examples.agg(*[avg(name).alias(name) for name in ("label", *base_features)])
        .first()
        .asDict()
    )
    if means["label"] is None:
        return examples.select(
            "_id", "observed_rate", "held_out", lit(50.0).alias("predicted_rate")
        )

    features = examples.fillna({name: means[name] or 0.0 for name in base_features})
    for key, prior_weight in PRIOR_REVIEWS.items():
        features = _with_target_encoding(
            features, examples, key, means["label"], prior_weight
        )
    input_cols = [*base_features, *(f"{key}_record" for key in PRIOR_REVIEWS)]
    assembled = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        materialize(features.drop(*PRIOR_REVIEWS), "helpfulness-features")
    )
    model = LinearRegression(solver="normal", regParam=PENALTY).fit(
        assembled.dropna(subset="label")
    )
    predicted_rate = F.round(least(greatest("prediction", lit(0.0)), lit(100.0)), 2)
    return model.transform(assembled).select(
        "_id", "observed_rate", "held_out", predicted_rate.alias("predicted_rate")
    )


def _with_target_encoding(
    df: DataFrame, examples: DataFrame, key: str, global_mean: float, prior_weight: int
) -> DataFrame:
    """Add a smoothed, mean-centred target encoding of ``key``, computed leave-one-out to avoid target leakage."""
    residual = col("label") - global_mean
    key_stats = (
        examples.dropna(subset=[key, "label"])
        .groupBy(key)
        .agg(F.sum(residual).alias("_excess"), count("*").alias("_reviews"))
    )
    joined = lookup_join(
        df, key_stats, key, ["_id"], "left", counts=examples.groupBy(key).count()
    )
    filled = joined.fillna(0, ["_excess", "_reviews"])
    other_review_count = col("_reviews") - isnotnull("label").cast("int")
    encoding = (col("_excess") - coalesce(residual, lit(0.0))) / (
        other_review_count + prior_weight
    )
    return filled.select(*df.columns, encoding.alias(f"{key}_record"))
