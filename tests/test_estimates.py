"""Test approximate aggregations and samples against exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starsift import Database
from starsift.analysis.features import FEATURES
from starsift.analysis.scorecards import estimate_brand_reach
from starsift.analysis.trials import write_trial_databases
from starsift.plans import (
    overviews,
    overviews_sql,
    statistics,
    statistics_sql,
    text_mining,
    text_mining_sql,
)
from starsift.sources.database import read_collection
from tests.comparison import assert_matches_sql, assert_same_rows, connect, rows


@pytest.fixture(scope="module")
def features(small_shop):
    return (
        connect(small_shop)
        .sql(statistics_sql.REVIEW_FEATURE_TABLE)
        .df()
        .set_index("_id")
    )


def test_brand_reach_is_exact_for_small_brands(spark, unruly_shop):
    assert_matches_sql(
        overviews.approx_brand_reach(spark, unruly_shop),
        connect(unruly_shop),
        overviews_sql.EXACT_BRAND_REACH,
    )


def test_large_brand_reach_is_within_tolerance_and_ignores_duplicates(spark):
    reviewer_id = col("id").cast("string")
    reviews_df = spark.range(200_000).select(
        reviewer_id.alias("_id"),
        lit("A").alias("asin"),
        reviewer_id.alias("reviewerID"),
    )
    brands_df = spark.createDataFrame([("A", "Acme")], "asin string, brand string")
    estimates = {
        estimate_brand_reach(input_df, brands_df).first().reviewers
        for input_df in (
            reviews_df.coalesce(1),
            reviews_df.union(reviews_df).repartition(5),
        )
    }
    assert list(estimates) == [pytest.approx(200_000, rel=0.04)]


def test_approx_quantiles_are_observed_values_within_rank_error(
    spark, small_shop, features
):
    estimates = rows(statistics.approx_feature_quantiles(spark, small_shop))
    assert sorted(row[:2] for row in estimates) == sorted(
        (name, level) for name in FEATURES for level in statistics.PERCENTILES
    )
    for name, percentile, estimate in estimates:
        values = features[name].to_numpy(dtype=float)
        matches_estimate = np.isclose(values, estimate, rtol=1e-12, atol=0)
        assert matches_estimate.any()
        assert ((values < estimate) & ~matches_estimate).sum() <= (
            percentile / 100 + 0.001
        ) * len(values) + 1
        assert ((values < estimate) | matches_estimate).sum() >= (
            percentile / 100 - 0.001
        ) * len(values) - 1


def test_approx_spearman_is_accurate_to_two_decimals(spark, small_shop):
    exact = {
        (a, b): value
        for a, b, value in connect(small_shop)
        .sql(statistics_sql.SPEARMAN_MATRIX)
        .fetchall()
    }
    estimated = {
        (a, b): value
        for a, b, value in rows(statistics.approx_spearman_matrix(spark, small_shop))
    }
    assert estimated == pytest.approx(exact, abs=0.002)


def test_pair_plot_sample_is_deterministic_and_representative(
    spark, small_shop, features
):
    first, second = (
        statistics.pair_plot_sample(spark, small_shop, n=3_000)
        .toPandas()
        .set_index("_id")
        for _ in range(2)
    )
    assert (
        len(first) == 3_000
        and first.index.is_unique
        and list(first.index) == list(second.index)
    )
    np.testing.assert_allclose(
        first, features.loc[first.index, first.columns].astype(float)
    )
    for name in FEATURES:
        population, sample = np.sort(features[name]), np.sort(
            features.loc[first.index, name]
        )
        ecdfs = [
            np.searchsorted(values, population, side="right") / len(values)
            for values in (population, sample)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.04


def test_approx_frequent_complaints_are_within_error_bounds(spark, large_shop):
    exact = dict(
        connect(large_shop)
        .sql(text_mining_sql.EXACT_COMPLAINT_PHRASE_COUNTS)
        .fetchall()
    )
    total = sum(exact.values())
    estimates = text_mining.approx_frequent_complaints(spark, large_shop).collect()
    assert {row.total_phrases for row in estimates} == {total}
    assert {phrase for phrase, count in exact.items() if count >= total / 10_000} <= {
        row.phrase for row in estimates
    }
    assert all(
        exact[row.phrase] >= total / 20_000 >= abs(row.occurrences - exact[row.phrase])
        for row in estimates
    )


def test_trial_databases_are_nested_and_include_all_reviews_of_sampled_products(
    spark, unruly_shop, tmp_path
):
    reviews_df, meta_df = (
        read_collection(spark, unruly_shop, name) for name in ("reviews", "meta")
    )
    manifest = write_trial_databases(
        reviews_df, meta_df, str(tmp_path), {"tiny": 5, "small": 40}
    ).collect()
    asins_by_trial = {
        trial: {row.asin for row in manifest if row.trial == trial}
        for trial in ("tiny", "small")
    }
    assert [len(asins) for asins in asins_by_trial.values()] == [
        5,
        40,
    ] and asins_by_trial["tiny"] < asins_by_trial["small"]
    latest_by_asin = {row.asin: row for row in meta_df.orderBy("_id").collect()}
    for trial, asins in asins_by_trial.items():
        database = Database(str(tmp_path), trial)
        assert_same_rows(
            rows(read_collection(spark, database, "meta")),
            [latest_by_asin[asin] for asin in asins],
        )
        assert_same_rows(
            rows(read_collection(spark, database, "reviews")),
            rows(reviews_df.where(col("asin").isin(asins))),
        )
