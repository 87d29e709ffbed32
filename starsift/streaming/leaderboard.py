"""Streaming leaderboard of brands, ranked by deduplicated review count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, desc, try_divide

from starsift import files
from starsift.analysis.prepare import product_brands
from starsift.analysis.reports import SHORT_LIST
from starsift.analysis.totals import product_totals
from starsift.functions.reviews import content_digest
from starsift.operators.ranking import top_k
from starsift.scratch import materialize
from starsift.sources.keyed_table import KeyedTable
from starsift.streaming.runner import (
    AVAILABLE_NOW,
    StreamingJob,
    Pace,
    add_to_totals,
    start,
)

TOTALS_SCHEMA = (
    "brand string, reviews_count_brand bigint, ratings bigint, rating_sum double"
)
LEADERBOARD_SCHEMA = (
    "place int, brand string, reviews_count_brand bigint, overall_mean_brand double"
)


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Emit ``(asin, overall)`` once per distinct review, in the batch where it first arrives. Requires update mode.

    Duplicates can arrive arbitrarily late, so every review's digest stays in the state store. ``dropDuplicates`` would
    send all duplicates of a review to one task, whereas an aggregation combines them before the shuffle. Each batch
    has a fixed timestamp, even on replay, so a review is new exactly when its first-seen and last-seen times match.
    """
    timestamped = reviews.select(
        content_digest().alias("digest"),
        "asin",
        "overall",
        current_timestamp().alias("batch"),
    )
    deduplicated = timestamped.groupBy("digest", "asin").agg(
        F.max("overall").alias("overall"),
        (F.min("batch") == F.max("batch")).alias("is_new"),
    )
    return deduplicated.filter("is_new").select("asin", "overall")


def track_brand_leaderboard(
    reviews: DataFrame,
    meta: DataFrame,
    output: str,
    n: int = SHORT_LIST,
    config: Pace = AVAILABLE_NOW,
) -> StreamingJob:
    """Maintain the top ``n`` brands by distinct review count. The catalogue is read once, at startup."""
    spark = reviews.sparkSession
    brands = materialize(product_brands(meta), "brands")
    totals = KeyedTable(
        spark, files.join_path(output, "brand_totals"), ["brand"], TOTALS_SCHEMA
    )
    leaderboard = KeyedTable(
        spark, files.join_path(output, "leaderboard"), ["place"], LEADERBOARD_SCHEMA
    )

    def update_leaderboard(new_reviews: DataFrame, batch_id: int) -> None:
        batch_totals = product_totals(new_reviews).withColumnRenamed(
            "reviews_count_product", "reviews_count_brand"
        )
        add_to_totals(
            totals,
            batch_totals.join(brands, "asin").drop("asin", "overall_mean_product"),
            batch_id,
        )
        brand_stats = totals.read().select(
            "brand",
            "reviews_count_brand",
            try_divide("rating_sum", "ratings").alias("overall_mean_brand"),
        )
        leaderboard.replace(
            top_k(brand_stats, [desc("reviews_count_brand"), "brand"], n), batch_id
        )

    return StreamingJob(
        [
            start(
                deduplicate_reviews(reviews),
                output,
                "update",
                update_leaderboard,
                config,
            )
        ],
        leaderboard.read,
    )
