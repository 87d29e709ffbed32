"""Test part-of-speech tagging of listings with a model that is too large to broadcast."""

import random

from starsift.plans import learning
from starsift.session import session_settings
from tests.comparison import assert_same_rows, rows
from tests.samples import write_database
from tests.settings import LARGE_DATA_CONFIG
from tests.shuffles import shuffle_bytes


def test_tags_listings_without_shuffling_model_per_token(spark, tmp_path):
    # The sentences and listings are synthetic.
    rng = random.Random(2)
    tags = {f"w{n}": ("NN", "JJ", "VB", "DT")[n % 4] for n in range(20)}
    training_sentences = [rng.choices([*tags], k=8) for _ in range(200)]
    database_path = write_database(
        tmp_path,
        tagged_sentences=[
            {"tokens": words, "pos_tags": [tags[word] for word in words]}
            for words in training_sentences
        ],
        meta=[
            {"asin": f"P{n}", "description": " ".join(rng.choices([*tags], k=100))}
            for n in range(300)
        ],
    )
    with session_settings(spark, LARGE_DATA_CONFIG), shuffle_bytes(
        spark
    ) as shuffle_sizes:
        terms_df = learning.context_feature_terms(spark, database_path)
        actual = rows(terms_df)
    assert sum(shuffle_sizes.values()) < 50 * 300 * 100
    assert_same_rows(actual, rows(learning.context_feature_terms(spark, database_path)))
