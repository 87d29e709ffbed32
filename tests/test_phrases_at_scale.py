"""Test counting recurring n-grams from token spans against brute-force counts."""

import random
import string
from collections import defaultdict

import pytest

from starsift.analysis.complaints import find_recurring_phrases
from starsift.operators.tokens import StopWords
from tests.comparison import assert_same_rows, rows
from tests.samples import create_collection_df
from tests.shuffles import shuffle_bytes


@pytest.mark.parametrize("size", [1, 4, 5])
def test_counts_are_exact_for_frequent_and_periodic_phrases(spark, as_if_large, size):
    # Synthetic reviews.
    rng = random.Random(size)
    occurrences = defaultdict(list)
    records = []
    for _ in range(2_000):
        words = rng.choices("abcdefgh", [20, 5, 1, 1, 1, 1, 1, 1], k=rng.randrange(15))
        asin = rng.choice([None, "popular", f"P{rng.randrange(50)}"])
        records.append({"asin": asin, "reviewText": " ".join(words)})
        for start in range(len(words) - size + 1):
            occurrences[" ".join(words[start : start + size])].append(asin)
    expected = [
        (phrase, len(asins), len(set(asins) - {None}))
        for phrase, asins in occurrences.items()
        if len(asins) > 1
    ]
    phrase_counts = find_recurring_phrases(
        create_collection_df(spark, "reviews", records), StopWords(frozenset()), size
    )
    assert_same_rows(rows(phrase_counts), expected)


def test_phrases_are_not_shuffled_individually(spark):
    # Synthetic reviews with 100 phrases each.
    rng = random.Random(1)
    texts = [
        " ".join(f"{rng.getrandbits(32):08x}" for _ in range(104)) for _ in range(1_000)
    ]
    reviews = create_collection_df(
        spark,
        "reviews",
        [{"asin": f"P{n}", "reviewText": text} for n, text in enumerate(texts)],
    )
    with shuffle_bytes(spark) as shuffle_sizes:
        phrase_counts = find_recurring_phrases(reviews, StopWords(frozenset()))
        assert phrase_counts.collect() == []
    assert sum(shuffle_sizes.values()) < 50 * 100 * len(texts)


def test_token_spans_are_shuffled_without_hash_keys(spark):
    # Synthetic reviews: each is a single token span, so short that a hash would noticeably increase its shuffle size.
    rng = random.Random(1)
    texts = [" ".join(rng.choices(string.ascii_letters, k=5)) for _ in range(20_000)]
    reviews = create_collection_df(
        spark, "reviews", [{"asin": "P", "reviewText": text} for text in texts]
    ).coalesce(1)
    with shuffle_bytes(spark) as shuffle_sizes:
        find_recurring_phrases(reviews, StopWords(frozenset())).collect()
    assert sum(shuffle_sizes.values()) < 15 * len(texts)


def test_counts_include_duplicates_and_exclude_missing_products_and_text(
    spark, as_if_large
):
    # Synthetic reviews.
    records = [
        *[{"_id": "copy", "asin": "P", "summary": "a b", "reviewText": "c d e"}] * 2,
        *[{"asin": asin, "reviewText": "a b c d e f"} for asin in (None, "")],
        {"asin": None, "summary": "x x x x x x"},
        *[{"asin": "Q", "reviewText": text} for text in (None, "", "...", "a b c d")],
    ]
    phrase_counts = find_recurring_phrases(
        create_collection_df(spark, "reviews", records), StopWords(frozenset())
    )
    assert_same_rows(
        rows(phrase_counts),
        [("a b c d e", 4, 2), ("b c d e f", 2, 1), ("x x x x x", 2, 0)],
    )
