"""Test that reviewer scorecards need few shuffles, including for hot keys with too many reviews for one task."""

import math
import random

import pytest

from starsift.analysis.prepare import product_brands
from starsift.analysis.scorecards import build_reviewer_scorecard
from tests.comparison import assert_same_rows, rows
from tests.samples import create_collection_df
from tests.shuffles import shuffle_bytes


def compute_scorecard(spark, reviews, brands):
    meta = create_collection_df(
        spark, "meta", [{"asin": asin, "brand": brand} for asin, brand in brands]
    )
    return rows(
        build_reviewer_scorecard(
            create_collection_df(spark, "reviews", reviews), product_brands(meta)
        )
    )


def test_reviews_are_shuffled_only_by_product_and_reviewer(spark, as_if_large):
    # Synthetic reviews, each with a unique reviewer.
    rng = random.Random(1)
    reviews = [
        {"reviewerID": f"{rng.getrandbits(64):016x}", "asin": f"P{n % 50}"}
        for n in range(20_000)
    ]
    with shuffle_bytes(spark) as shuffle_sizes:
        assert len(
            compute_scorecard(spark, reviews, [(f"P{n}", f"B{n}") for n in range(50)])
        ) == len(reviews)
    assert sum(size > 10 * len(reviews) for size in shuffle_sizes.values()) <= 2


def test_hot_reviewer_key_is_partially_aggregated_before_shuffle(spark, as_if_large):
    # Synthetic reviews with random ratings, so the shuffle data does not compress.
    rng = random.Random(1)
    reviews = [
        {"reviewerID": "busy", "asin": "P", "overall": rng.uniform(1, 5)}
        for _ in range(20_000)
    ]
    with shuffle_bytes(spark) as shuffle_sizes:
        assert [
            row[:4] for row in compute_scorecard(spark, reviews, [("P", "Acme")])
        ] == [("busy", len(reviews), 1, 1)]
    assert sum(size > 4 * len(reviews) for size in shuffle_sizes.values()) <= 1


@pytest.mark.parametrize("busy, usual", [("busy", ""), ("", "usual")])
def test_dirty_and_duplicate_reviews_count_equally_for_hot_and_regular_keys(
    spark, as_if_large, busy, usual
):
    # Synthetic catalog and reviews.
    brands = [
        ("A", "Old"),
        ("A", "Acme"),
        ("B", "acme"),
        ("C", "Acme"),
        ("D", "No Brand"),
        ("E", ""),
        (None, "Lost"),
    ]
    templates = [
        *[{"_id": "copy", "asin": "A", "overall": 5.0, "helpful": [1, 2]}] * 2,
        {"asin": "B", "overall": 2.0, "helpful": [3, 0]},
        {"asin": "C", "overall": math.nan, "helpful": [None, 3]},
        *[
            {"asin": asin, "helpful": []}
            for asin in ("D", "E", "", None, "unlisted", "D", None)
        ],
    ]
    copies = {busy: 100, usual: 1, None: 2}
    reviews = [
        {**review, "reviewerID": reviewer}
        for reviewer, count in copies.items()
        for review in templates * count
    ]
    assert_same_rows(
        compute_scorecard(spark, [*reviews, {"reviewerID": "silent"}], brands),
        [
            (busy, 1100, 7, 2, 4.0, 100 / 3, 500),
            (usual, 11, 7, 2, 4.0, 100 / 3, 5),
            ("silent", 1, 0, 0, None, None, 0),
        ],
    )
