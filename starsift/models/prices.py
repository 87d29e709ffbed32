"""Estimate prices from listings using ridge regression of log price on hashed words, brand and categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    expm1,
    flatten,
    greatest,
    least,
    lit,
    log1p,
    lower,
    trim,
    when,
)

from starsift.functions.numbers import known
from starsift.functions.text import words
from starsift.models.holdout import is_held_out
from starsift.models.terms import fit_ridge, linear_score, store_examples, term_buckets

PENALTY = 0.003


def impute_prices(products: DataFrame) -> DataFrame:
    """Return ``(asin, price, held_out, predicted_price, filled_price)`` for every product.

    The log transform limits the influence of expensive outliers, so predictions are close to the typical price of
    similar products. Predictions are clipped to the range of the training prices.
    """
    buckets = concat(
        term_buckets(words("title"), "title"),
        term_buckets(words("description"), "description"),
        term_buckets(array(trim("brand")), "brand"),
        term_buckets(flatten(array_compact("categories")), "category"),
    )
    price = known("price")
    hashed = products.withColumns(
        {name: lower(name) for name in ("title", "description", "brand")}
    ).select(
        "asin",
        price.alias("price"),
        is_held_out().alias("held_out"),
        when(~is_held_out() & (price >= 0), log1p(price)).alias("label"),
        buckets.alias("buckets"),
    )
    examples = store_examples(hashed, "price-examples")
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        predicted_log_price = lit(min_label or 0.0)
    else:
        # Penalising standardised weights would overfit: a word unique to one product could explain its entire price.
        score = linear_score(
            examples, fit_ridge(examples.dropna(subset="label"), "asin", PENALTY)
        )
        predicted_log_price = least(greatest(score, lit(min_label)), lit(max_label))
    predictions = examples.select(
        "asin",
        "price",
        "held_out",
        F.round(expm1(predicted_log_price), 2).alias("predicted_price"),
    )
    return predictions.withColumn("filled_price", coalesce("price", "predicted_price"))
