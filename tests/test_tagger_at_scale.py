"""Tests for the tagger at scale, where frequent features are broadcast and rare features are joined."""

import numpy as np
import pytest
from pyspark.sql.functions import array, concat, lit

from starsift.models import tagger
from starsift.session import session_settings
from tests.comparison import assert_same_rows, rows
from tests.samples import create_collection_df
from tests.settings import LARGE_DATA_CONFIG
from tests.shuffles import shuffle_bytes


@pytest.mark.parametrize(
    ("broadcast_counts", "bytes_per_token"), [(0, 5_000), (9_000, 250)]
)
def test_tags_are_independent_of_broadcast_limit(
    spark, monkeypatch, broadcast_counts, bytes_per_token
):
    # Synthetic sentences with random tags, so that any feature can change a prediction.
    rng = np.random.default_rng(7)
    samples = zip(rng.zipf(2, (1_000, 8)), rng.integers(20, size=(1_000, 8)))
    records = [
        {
            "sentence_id": sentence_id,
            "tokens": [f"w{n}" for n in word_ids],
            "pos_tags": [f"T{n}" for n in tag_ids],
        }
        for sentence_id, (word_ids, tag_ids) in enumerate(samples)
    ]
    records += [
        {"sentence_id": 2_000 + n, "tokens": words}
        for n, words in enumerate([[None, "w9", "New"], [], None])
    ]
    sentences_df = create_collection_df(spark, "tagged_sentences", records)
    monkeypatch.setattr(tagger, "MAX_BROADCAST_COUNTS", broadcast_counts)
    with session_settings(spark, LARGE_DATA_CONFIG), shuffle_bytes(
        spark
    ) as shuffle_sizes:
        tagged_df = tagger.tag_all_sentences(sentences_df)
        actual_rows = rows(tagged_df)
    assert sum(shuffle_sizes.values()) < bytes_per_token * len(actual_rows)
    assert_same_rows(actual_rows, rows(tagger.tag_all_sentences(sentences_df)))


def generate_tagged_sentences(spark):
    # Synthetic sentences: most draw on three frequent words; the rest each have a unique word and varying tags.
    rng = np.random.default_rng(5)
    records = [
        {"tokens": [f"w{n}" for n in row], "pos_tags": ["T"] * 8}
        for row in rng.integers(3, size=(300, 8))
    ]
    records += [
        {"tokens": ["w0", f"r{n}"], "pos_tags": [f"T{n % 7}", f"T{n % 11}"]}
        for n in range(200)
    ]
    return create_collection_df(
        spark,
        "tagged_sentences",
        [{"sentence_id": n, **record} for n, record in enumerate(records)],
    )


@pytest.mark.parametrize("broadcast_counts", [400, tagger.MAX_BROADCAST_COUNTS])
def test_sentences_of_frequent_and_unseen_words_avoid_shuffle(
    spark, monkeypatch, broadcast_counts
):
    train_df = generate_tagged_sentences(spark)
    tokens_col = array(
        lit("w0"), lit("w1"), concat(lit("New"), "id", lit("x")), lit("w2")
    )
    sentences_df = train_df.select("sentence_id", "tokens").union(
        spark.range(1_000, 21_000).select("id", tokens_col)
    )
    model = tagger.Tagger.train(train_df)
    monkeypatch.setattr(tagger, "MAX_BROADCAST_COUNTS", broadcast_counts)
    with session_settings(spark, LARGE_DATA_CONFIG), shuffle_bytes(
        spark
    ) as shuffle_sizes:
        tagged_df = model.tag(sentences_df, ["sentence_id"])
        actual_rows = rows(tagged_df)
    assert sum(shuffle_sizes.values()) < 3 * len(actual_rows)
    assert sorted(actual_rows) == sorted(rows(model.tag(sentences_df, ["sentence_id"])))


def test_tags_are_unchanged_when_bloom_filter_is_saturated(spark, monkeypatch):
    sentences_df = generate_tagged_sentences(spark)
    all_ones = np.full(tagger.BLOOM_FILTER_BITS // 8, 255, np.uint8)
    monkeypatch.setattr(tagger, "MAX_BROADCAST_COUNTS", 400)
    monkeypatch.setattr(
        tagger, "_sieve", lambda _: spark.sparkContext.broadcast(all_ones)
    )
    with session_settings(spark, LARGE_DATA_CONFIG):
        actual_rows = rows(tagger.tag_all_sentences(sentences_df))
    assert_same_rows(actual_rows, rows(tagger.tag_all_sentences(sentences_df)))
