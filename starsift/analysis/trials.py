"""Small, referentially consistent sample databases for testing a job before running it on the full dataset."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from starsift.operators.cleaning import latest_per_key
from starsift.operators.joins import lookup_join
from starsift.operators.sampling import digest_sample
from starsift.scratch import materialize
from starsift.session import run_concurrently
from starsift.sources.database import Database, write_collection

# Number of products in each trial database, keyed by database name.
TRIAL_SIZES = {"test": 1_000, "test2": 10_000, "test3": 50_000}


def write_trial_databases(
    reviews: DataFrame,
    meta: DataFrame,
    folder: str,
    sizes: Mapping[str, int] = TRIAL_SIZES,
) -> DataFrame:
    """Write nested product samples with all their reviews, and return ``(trial, asin, review_count)``.

    Any job can read a sample as ``Database(folder, trial)``. The full collections are scanned only for the largest
    sample; the smaller samples are subsets of it.
    """
    spark = reviews.sparkSession
    asins = materialize(meta.select("asin").dropna().distinct(), "asins")
    sampled_asins = materialize(
        digest_sample(asins, "asin", max(sizes.values()), asins.count()), "chosen"
    )
    largest_sample = [
        lookup_join(reviews, sampled_asins, "asin", ["_id"]),
        latest_per_key(
            lookup_join(meta, sampled_asins, "asin", ["_id"]), ["asin"], "_id"
        ),
    ]
    # The join leaves few rows per partition, so rebalance to avoid writing small files.
    trial_reviews, trial_meta = run_concurrently(
        spark, materialize, [df.hint("rebalance") for df in largest_sample]
    )
    collections = {
        "reviews": (trial_reviews, reviews.columns),
        "meta": (trial_meta, meta.columns),
    }

    def write_trial_collection(target: tuple[str, str]) -> None:
        trial, name = target
        df, columns = collections[name]
        write_collection(
            df.filter(col("place") <= sizes[trial]).select(*columns),
            Database(folder, trial),
            name,
        )

    run_concurrently(
        spark,
        write_trial_collection,
        [(trial, name) for trial in sizes for name in collections],
    )
    review_counts = trial_reviews.groupBy("asin").agg(count("*").alias("review_count"))
    products = sampled_asins.join(review_counts, "asin", "left").fillna(
        0, ["review_count"]
    )
    trial_summaries = (
        products.filter(col("place") <= size).select(
            lit(trial).alias("trial"), "asin", "review_count"
        )
        for trial, size in sizes.items()
    )
    return reduce(DataFrame.union, trial_summaries)
