"""Test the generic operators against brute-force results, mostly on the code paths for large inputs."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    exp,
    floor,
    lit,
    pmod,
    repeat,
    sha2,
    sqrt,
    when,
    xxhash64,
)

from starsift import files, scratch
from starsift.operators import clustering
from starsift.operators.cleaning import fill_with_mean, latest_per_key
from starsift.operators.correlation import correlation_matrix, pair_correlations
from starsift.operators.joins import SALT, HotKeys, fits_broadcast, lookup_join
from starsift.operators.pagerank import pagerank
from starsift.operators.ranking import (
    GROUP_LIMIT_SETTING,
    number_rows,
    running_count,
    top_k_per_group,
)
from starsift.operators.ranks import MeanRanks, approximate_ranks, weighted_ranks
from starsift.operators.sampling import digest_sample
from starsift.operators.terms import frequent_terms
from starsift.operators.tokens import StopWords, phrase_rows, with_tokens
from starsift.scratch import materialize
from starsift.session import session_settings
from starsift.sources.database import read_collection
from tests.comparison import assert_same_rows, rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(6_000).withColumn("key", key)


def test_latest_per_key_keeps_entire_latest_row(spark):
    versions = spark.createDataFrame(
        [("a", 2, None), ("a", 1, "old"), ("b", 1, "only")],
        "key string, version int, x string",
    )
    assert_same_rows(
        rows(latest_per_key(versions, ["key"], "version")),
        [("a", 2, None), ("b", 1, "only")],
    )


@pytest.mark.parametrize(
    ("known", "fill"),
    [
        ([1, 4, 6], 3),
        ([-1, -4, -6], -3),
        ([2**63 - 1, 2**63 - 3], 2**63 - 2),
        ([], None),
    ],
)
def test_integer_imputation_truncates_exact_mean(spark, known, fill):
    df = spark.createDataFrame([(value,) for value in [None, *known]], "x bigint")
    assert [row.x for row in fill_with_mean(df, ["x"]).collect()] == [fill, *known]


def test_row_numbers_and_running_counts_span_range_partitions(spark, as_if_large):
    values = random.Random(1).sample(range(10**6), 3_000)
    df = spark.createDataFrame([(value,) for value in values], "x bigint")
    descending = sorted(values, reverse=True)
    numbered = number_rows(df, [desc("x")])
    assert len(numbered.inputFiles()) > 1
    assert_same_rows(rows(numbered, "place", "x"), enumerate(descending, start=1))
    assert_same_rows(
        rows(running_count(df, [desc("x")], "x", "total")),
        zip(descending, accumulate(descending)),
    )


@pytest.mark.parametrize(
    "threshold", ["1000", "-1"], ids=["cut-by-spark", "cut-in-shards"]
)
def test_top_k_per_group(spark, skewed, threshold):
    counts, expected = Counter(), []
    for row_id, key in sorted(rows(skewed), reverse=True):
        counts[key] += 1
        if counts[key] <= 3:
            expected.append((key, counts[key], row_id))
    with session_settings(spark, {GROUP_LIMIT_SETTING: threshold}):
        assert_same_rows(
            rows(top_k_per_group(skewed, ["key"], [desc("id")], 3)), expected
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    lookup = spark.range(0, 700, 2).select(
        col("id").alias("key"), (col("id") * 10).alias("value")
    )
    assert_same_rows(
        rows(lookup_join(skewed, lookup, "key", ["id"], how)),
        rows(skewed.join(lookup, "key", how)),
    )


def test_join_and_row_numbering_are_correct_after_task_retry(
    spark, skewed, as_if_large
):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 100)
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() == 0
            ):
                raise RuntimeError("simulated loss")
            yield batch.slice(100)

    keys = spark.range(500).toDF("key")
    numbered = number_rows(
        lookup_join(
            skewed.mapInArrow(fail_first_attempt, skewed.schema), keys, "key", ["id"]
        ),
        ["id"],
    )
    assert_same_rows(
        rows(numbered, "place", "id"),
        enumerate((n for n in range(6_000) if n % 3 < 2), start=1),
    )


def test_salting_splits_hot_keys_including_null(skewed):
    bucket_counts = (
        HotKeys.measure(skewed, "key")
        .scatter(skewed, ["id"])
        .groupBy("key", SALT)
        .count()
    )
    assert bucket_counts.agg(F.max("count")).first()[0] < skewed.count() / 20


def test_fits_broadcast_uses_measured_size(spark):
    df = materialize(
        spark.range(50_000).select(sha2(col("id").cast("string"), 256).alias("key"))
    )
    assert fits_broadcast(df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert not fits_broadcast(df)


@pytest.fixture(scope="module")
def measurements():
    """Return numeric data with ties, a near-constant column, and a small variance around a large offset."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=20_000)
    return pd.DataFrame(
        {
            "smooth": base,
            "stars": np.clip(np.rint(base + rng.normal(size=len(base))), -2, 1) + 0.0,
            "rare": np.where(base > 3.2, base, 0.0),
            "offset": 1.7e9 + np.rint(base * 30 + rng.normal(size=len(base)) * 50),
        }
    )


def to_square_matrix(matrix, columns):
    return (
        matrix.toPandas()
        .pivot(index="feature_a", columns="feature_b", values="coefficient")
        .loc[columns, columns]
    )


def test_pearson_matrix_matches_pandas(spark, measurements):
    columns = list(measurements)
    matrix = correlation_matrix(spark.createDataFrame(measurements), columns)
    np.testing.assert_allclose(
        to_square_matrix(matrix, columns), measurements.corr(), atol=1e-7
    )


def test_correlation_with_constant_column_is_null(spark):
    df = spark.range(0, 1_001, 1, 7).select(col("id").alias("x"), lit(0.1).alias("y"))
    assert rows(pair_correlations(df, [("x", "y")])) == [("x", "y", None, 1_001)]


def test_mean_ranks_match_pandas(spark, measurements, as_if_large):
    columns = list(measurements)
    df = spark.createDataFrame(measurements.reset_index())
    ranked = MeanRanks.fit(df, columns).apply(df, columns, ["index"])
    np.testing.assert_array_equal(
        ranked.toPandas().sort_values("index")[columns], measurements.rank()
    )


def test_weighted_ranks_match_ranks_of_repeated_rows(spark, measurements, as_if_large):
    columns = list(measurements)
    weighted = measurements.assign(copies=1 + measurements.index % 3)
    ranked = weighted_ranks(
        spark.createDataFrame(weighted.reset_index()), columns, "index", "copies"
    )
    expected = (
        measurements.loc[measurements.index.repeat(weighted.copies)]
        .rank()
        .groupby(level=0)
        .first()
    )
    np.testing.assert_array_equal(
        ranked.toPandas().sort_values("index")[columns], expected
    )


def test_approximate_ranks_give_spearman_to_two_decimals(spark, measurements):
    columns = list(measurements)
    matrix = correlation_matrix(
        approximate_ranks(spark.createDataFrame(measurements), columns), columns
    )
    np.testing.assert_allclose(
        to_square_matrix(matrix, columns), measurements.rank().corr(), atol=0.002
    )


def test_digest_samples_are_exact_size_nested_and_unaffected_by_prefilter(spark):
    keys = spark.range(30_000).select(col("id").cast("string").alias("key"))
    unfiltered_sample = rows(
        digest_sample(keys.repartition(5), "key", 500, population=1)
    )
    assert len(unfiltered_sample) == 500
    assert (
        rows(digest_sample(keys, "key", 100, population=30_000))
        == unfiltered_sample[:100]
    )


def test_frequent_terms_stay_within_error_bounds_when_sketches_overflow(spark):
    total, support = 200_000, 0.01
    zipf = floor(exp(pmod(xxhash64("id"), lit(10**6)) / 10**6 * 12)).cast("string")
    df = spark.range(0, total, 1, 5).select(zipf.alias("term"))
    exact = dict(rows(df.groupBy("term").count()))
    approx = {
        term: count
        for term, count, row_count in rows(frequent_terms(df, "term", support))
        if row_count == total
    }
    assert {term for term, count in exact.items() if count >= total * support} <= set(
        approx
    )
    assert all(
        exact[term] >= total * support / 2 >= abs(count - exact[term])
        for term, count in approx.items()
    )
    assert approx


@pytest.mark.parametrize("n", [1, 2, 5])
def test_phrase_rows_returns_all_ngrams(spark, n):
    texts = {length: list("abcdefg"[:length]) for length in range(8)}
    expected = [
        (length, start, " ".join(tokens[start : start + n]))
        for length, tokens in texts.items()
        for start in range(length - n + 1)
    ]
    documents = spark.createDataFrame(
        [*texts.items(), (-1, None)], "id int, tokens array<string>"
    )
    assert_same_rows(rows(phrase_rows(documents, ["id"], n)), expected)


def test_inline_and_joined_stop_words_give_same_tokens(spark, unruly_shop, as_if_large):
    reviews = read_collection(spark, unruly_shop, "reviews").select(
        "_id", "summary", "reviewText"
    )
    words = read_collection(spark, unruly_shop, "stop_words")
    inline = StopWords.from_table(words)
    joined = StopWords.from_table(words, max_inline=2)
    assert inline.table is None and joined.table is not None
    assert_same_rows(
        *[
            rows(with_tokens(reviews, "_id", reviews.columns[1:], stop.plus(["No"])))
            for stop in (inline, joined)
        ]
    )
    tokens = spark.createDataFrame([("the",), ("The",), ("rope",)], "token string")
    assert (
        sorted(rows(joined.remove_from(tokens)))
        == rows(inline.remove_from(tokens))
        == [("The",), ("rope",)]
    )


def test_built_in_stop_words_are_english(spark):
    assert {"the", "and"} <= StopWords.english().inline


def test_table_with_large_uncompressed_size_is_not_broadcast(spark):
    table = materialize(
        spark.range(300).select("id", repeat(lit("wide"), 25_000).alias("text"))
    )
    joined = lookup_join(
        spark.range(900).selectExpr("id % 300 AS id", "id AS row"), table, "id", ["row"]
    )
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert fits_broadcast(table.select("id")) and not fits_broadcast(
        table.select("id", array("text").alias("texts"))
    )
    assert "SortMergeJoin" in plan and SALT in plan and joined.count() == 900


def test_digest_sample_is_complete_when_population_is_overestimated(spark):
    keys = spark.range(400).select(col("id").cast("string").alias("key"))
    assert rows(digest_sample(keys, "key", 50, population=10**7)) == rows(
        digest_sample(keys, "key", 50, 400)
    )


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        clustering.fit_kmeans(
            spark.range(200).withColumn("x", sqrt("id")), "id", ["x"], [4], seed=1
        )


def test_pagerank_drops_intermediate_scratch_tables(spark):
    scratch_dir = scratch.new_scratch_path(spark, "probe").rpartition("/")[0]
    before = set(files.list_names(spark, scratch_dir))
    ring = spark.range(4).select(
        col("id").alias("source"), ((col("id") + 1) % 4).alias("target")
    )
    scores = pagerank(
        ring.select(col("source").alias("node")),
        ring.withColumn("share", lit(1.0)),
        damping=0.6,
    )
    assert [row.score for row in scores.collect()] == pytest.approx([0.25] * 4)
    assert len(set(files.list_names(spark, scratch_dir)) - before) == 1


def test_drop_materialized_ignores_non_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    scratch.drop_materialized(external_df)
    assert external_df.count() == 3
