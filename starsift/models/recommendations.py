"""Recommend popular products from the departments each user buys from.

A product's score for a user is its like count, multiplied by a boost that grows with the user's activity in the
product's department. The ranking within a department is the same for all users, so a user's exact top products are
among the highest unreviewed ones in a few ranking groups (the ``shelf`` column): one for each of their departments,
and one for the whole catalogue. This avoids both user-product and product-product cross joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starsift.functions.catalog import PATH_SEPARATOR
from starsift.functions.reviews import is_good
from starsift.operators.aggregates import sum_or_zero
from starsift.operators.joins import lookup_join
from starsift.operators.ranking import number_rows, top_k_per_group
from starsift.scratch import materialize

DEPARTMENT_DEPTH = 2

# Smoothing of user preferences: the weight of the global average, in number of reviews.
PRIOR_REVIEWS = 3.0

SLOTS_PER_ROW = 1_000

# Department group IDs are non-negative hashes of the department name, so this sentinel cannot collide with them.
_WHOLE_CATALOG = -1


def recommend(
    reviews: DataFrame,
    products: DataFrame,
    n: int = 10,
    prior_reviews: float = PRIOR_REVIEWS,
    depth: int = DEPARTMENT_DEPTH,
) -> DataFrame:
    """Return ``(reviewerID, place, asin)``: the top ``n`` unreviewed products per user who liked a catalogue product.

    A like is a rating above neutral. A department is the first ``depth`` levels of a product's first category path.
    """
    department = array_join(F.slice(get("categories", 0), 1, depth), PATH_SEPARATOR)
    group_id = when(department.isNotNull(), shiftrightunsigned(xxhash64(department), 1))
    catalog = materialize(products.select("asin", group_id.alias("shelf")), "catalog")
    valid_reviews = reviews.dropna(subset=["reviewerID", "asin"]).select(
        "_id", "reviewerID", "asin", "overall"
    )
    by_user_product = lookup_join(valid_reviews, catalog, "asin", ["_id"]).groupBy(
        "reviewerID", "asin", "shelf"
    )
    history = materialize(
        by_user_product.agg(count_if(is_good()).alias("likes")), "history"
    )
    rankings = _rank_by_popularity(catalog, history)
    candidates = lookup_join(
        _generate_candidate_slots(history, rankings, n, prior_reviews),
        rankings.drop("shelf"),
        "slot",
        ["reviewerID"],
    )
    scored = candidates.groupBy("reviewerID", "asin").agg(
        F.max(col("likes") * col("boost")).alias("score")
    )
    unreviewed = scored.join(history, ["reviewerID", "asin"], "left_anti")
    return top_k_per_group(unreviewed, ["reviewerID"], [desc("score"), "asin"], n).drop(
        "score"
    )


def _explode_ranking_groups(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "shelf", explode(array_compact(array("shelf", lit(_WHOLE_CATALOG))))
    )


def _rank_by_popularity(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Return ``(asin, shelf, likes, slot)``, where ``slot`` is a global row number by group, then descending likes."""
    like_counts = history.groupBy("asin").agg(F.sum("likes").alias("likes"))
    catalog_with_likes = catalog.join(like_counts, "asin", "left").fillna({"likes": 0})
    return number_rows(
        _explode_ranking_groups(catalog_with_likes),
        ["shelf", desc("likes"), "asin"],
        "slot",
    )


def _generate_candidate_slots(
    history: DataFrame, rankings: DataFrame, n: int, prior_reviews: float
) -> DataFrame:
    """Return ``(reviewerID, slot, boost)`` for each group's top ``n`` slots, plus one per product already reviewed."""
    (total_likes,) = history.agg(sum_or_zero("likes")).first()
    like_share = (F.sum("likes") + 1) / (total_likes + 1)
    group_stats = rankings.groupBy("shelf").agg(
        F.min("slot").alias("first"),
        F.max("slot").alias("last"),
        like_share.alias("share"),
    )
    activity = (
        _explode_ranking_groups(history)
        .groupBy("reviewerID", "shelf")
        .agg(count("*").alias("reviewed"))
    )
    eligible_users = history.filter(col("likes") > 0).select("reviewerID").distinct()
    user_groups = lookup_join(
        activity.join(eligible_users, "reviewerID"),
        materialize(group_stats, "shelves"),
        "shelf",
        ["reviewerID"],
    )

    affinity = col("reviewed") / (prior_reviews * col("share"))
    boost = when(col("shelf") == _WHOLE_CATALOG, 1.0).otherwise(1 + affinity)
    last_slot = least("last", col("first") + col("reviewed") + n - 1)
    # Split slot ranges into chunks and repartition before exploding, to avoid skew from very active users.
    chunk_start = explode(sequence("first", last_slot, lit(SLOTS_PER_ROW)))
    chunks = user_groups.select(
        "reviewerID",
        boost.alias("boost"),
        chunk_start.alias("start"),
        last_slot.alias("last"),
    )
    slot = explode(sequence("start", least("last", col("start") + SLOTS_PER_ROW - 1)))
    repartitioned = materialize(chunks.repartition("reviewerID", "start"), "stretches")
    return repartitioned.select("reviewerID", "boost", slot.alias("slot"))
