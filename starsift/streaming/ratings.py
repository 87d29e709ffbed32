"""Running aggregates over a stream of reviews.

No watermark is set because reviews can arrive years late and must still be counted. State therefore grows with the
number of result rows, and each batch writes only the rows that it changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from starsift import files
from starsift.analysis.features import REVIEW_PAIRS, get_complete_review_features
from starsift.functions.dates import week_start
from starsift.functions.reviews import is_bad, is_complaint, is_good
from starsift.operators.aggregates import mean_ignoring_missing
from starsift.operators.correlation import pair_correlations
from starsift.sources.keyed_table import KeyedTable
from starsift.streaming.runner import AVAILABLE_NOW, StreamingJob, Pace, start


def track_product_ratings(
    reviews: DataFrame, output: str, config: Pace = AVAILABLE_NOW
) -> StreamingJob:
    """Maintain each product's review count, mean rating, and counts of good and bad reviews."""
    ratings = (
        reviews.dropna(subset="asin")
        .groupBy("asin")
        .agg(
            count("*").alias("reviews_count_product"),
            mean_ignoring_missing("overall").alias("overall_mean_product"),
            count_if(is_good()).alias("good_reviews"),
            count_if(is_bad()).alias("bad_reviews"),
        )
    )
    return _start_upsert_stream(ratings, ["asin"], output, "product_ratings", config)


def track_weekly_complaints(
    reviews: DataFrame, output: str, config: Pace = AVAILABLE_NOW
) -> StreamingJob:
    """Maintain complaint counts per product and UTC week of the review date. Weeks with no complaints are omitted."""
    weekly_counts = (
        reviews.withColumn("week_start", week_start("unixReviewTime"))
        .dropna(subset=["asin", "week_start"])
        .groupBy("asin", "week_start")
        .agg(
            count("*").alias("review_count"),
            count_if(is_complaint()).alias("complaints"),
        )
    )
    weekly_complaints = weekly_counts.filter(col("complaints") > 0).withColumn(
        "complaint_share", col("complaints") / col("review_count")
    )
    return _start_upsert_stream(
        weekly_complaints, ["asin", "week_start"], output, "weekly_complaints", config
    )


def track_correlations(
    reviews: DataFrame, output: str, config: Pace = AVAILABLE_NOW
) -> StreamingJob:
    """Maintain correlations between rating, helpfulness and date. State holds a few statistical moments per pair."""
    key_cols = ["feature_a", "feature_b"]
    pairs = list(REVIEW_PAIRS.values())
    job = _start_upsert_stream(
        pair_correlations(get_complete_review_features(reviews), pairs),
        key_cols,
        output,
        "correlations",
        config,
    )

    def read_all_pairs() -> DataFrame:
        pair_array = array(
            *[
                struct(
                    *[lit(name).alias(column) for name, column in zip(pair, key_cols)]
                )
                for pair in pairs
            ]
        )
        all_pairs = reviews.sparkSession.range(0, 1, 1, 1).select(inline(pair_array))
        return all_pairs.join(job.current(), key_cols, "left").fillna(
            {"observations": 0}
        )

    return StreamingJob(job.queries, read_all_pairs)


def _start_upsert_stream(
    agg_df: DataFrame, key_cols: Sequence[str], output: str, name: str, config: Pace
) -> StreamingJob:
    table = KeyedTable(
        agg_df.sparkSession, files.join_path(output, name), key_cols, agg_df.schema
    )
    return StreamingJob(
        [start(agg_df, output, "update", table.upsert, config)], table.read
    )
