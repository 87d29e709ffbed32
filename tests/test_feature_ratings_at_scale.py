"""Test that advertised feature ratings are computed without aggregating every review token."""

import math
import random

import pytest

from starsift.analysis.keywords import compare_advertised_feature_ratings
from starsift.operators.tokens import StopWords
from tests.comparison import assert_same_rows, rows
from tests.samples import LEXICON, STOP_WORDS, create_collection_df
from tests.shuffles import shuffle_bytes


def compute_feature_ratings(spark, reviews, listings, stop_words):
    reviews = create_collection_df(spark, "reviews", reviews)
    catalog = create_collection_df(spark, "meta", listings)
    return compare_advertised_feature_ratings(
        reviews,
        catalog,
        stop_words,
        create_collection_df(spark, "tag_lexicon", LEXICON),
    )


def test_non_feature_tokens_are_not_shuffled_individually(spark, as_if_large):
    # Synthetic listings and reviews; each review has one feature term and 100 other words.
    rng = random.Random(1)
    asins = [f"P{i}" for i in range(1_000)]
    texts = [" ".join(f"{rng.getrandbits(24):06x}" for _ in range(100)) for _ in asins]
    reviews = [
        {"asin": asin, "overall": 5.0, "reviewText": f"blade {text}"}
        for asin, text in zip(asins, texts)
    ]
    listings = [{"asin": asin, "title": "blade"} for asin in asins]
    with shuffle_bytes(spark) as shuffle_sizes:
        ratings_df = compute_feature_ratings(
            spark, reviews, listings, StopWords(frozenset())
        )
        assert_same_rows(
            rows(ratings_df), [(asin, "blade", 1, 1, 0, 5.0, None) for asin in asins]
        )
    assert sum(shuffle_sizes.values()) < 1.5 * sum(map(len, texts))


@pytest.mark.parametrize(
    "max_inline", [0, 100], ids=["joined stop list", "inline stop list"]
)
def test_handles_edge_case_and_duplicate_reviews_for_hot_key(
    spark, as_if_large, max_inline
):
    # The listings and reviews are synthetic.
    listings = [
        {
            "asin": "hot",
            "title": "sharp blade",
            "description": "the blade bLADE étui Rope broke",
        },
        {"asin": "", "description": "rope"},
        {"asin": "textless"},
        {"asin": "unreviewed", "title": "blade"},
        {"asin": None, "title": "blade"},
    ]
    reviews = [
        *[
            {
                "_id": "copy",
                "asin": "hot",
                "overall": 5.0,
                "summary": "Blade",
                "reviewText": "the BLADE blade",
            }
        ]
        * 100,
        {"asin": "hot", "overall": 1.0, "reviewText": "éTUI SHARP rope broke"},
        {"asin": "hot", "overall": 3.0, "reviewText": "Étui sharp"},
        *[
            {"asin": "hot", "overall": 2.0, "reviewText": text}
            for text in (None, "", "the ...")
        ],
        *[
            {"asin": "hot", "overall": rating, "reviewText": "blade"}
            for rating in (None, math.nan)
        ],
        *[
            {"asin": asin, "overall": 4.0, "reviewText": "blade rope"}
            for asin in (None, "", "textless", "unlisted")
        ],
    ]
    stop_words = StopWords.from_table(
        create_collection_df(spark, "stop_words", STOP_WORDS), max_inline
    )
    assert_same_rows(
        rows(compute_feature_ratings(spark, reviews, listings, stop_words)),
        [
            ("hot", "blade", 100, 100, 0, 5.0, 2.0),
            ("hot", "sharp", 2, 0, 1, 2.0, 506 / 103),
            ("hot", "étui", 1, 0, 1, 1.0, 509 / 104),
            ("", "rope", 1, 1, 0, 4.0, None),
        ],
    )
