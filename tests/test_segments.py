"""Test the invariants of a valid clustering, since there is no single expected result."""

import numpy as np
import pytest

from starsift.analysis.segments import (
    SCALED_FEATURE_COLUMNS,
    assign_segments,
    get_products_by_keys,
    sweep_segment_counts,
)
from starsift.plans import segmentation, text_mining
from starsift.plans.inputs import Inputs
from starsift.plans.segmentation_sql import (
    ALL_PRODUCTS,
    TOP_PRODUCT_FEATURES,
    with_revenue_score,
)
from starsift.plans.shared_sql import TABLES
from starsift.plans.steps import scoring, wording
from starsift.plans.steps.scoring_sql import SCALED_CLUSTER_FEATURES
from starsift.plans.text_mining_sql import KEYWORDS_OF_GIVEN_SEGMENTS
from tests.comparison import assert_matches_sql, assert_same_rows, connect, rows


def distances(points, centers):
    return np.linalg.norm(points[:, None, :] - np.asarray(centers)[None, :, :], axis=2)


def sum_squared_deviations(points):
    return ((points - points.mean(axis=0)) ** 2).sum()


def create_products_df(spark, points):
    return spark.createDataFrame(
        [(f"P{index:04d}", *map(float, point)) for index, point in enumerate(points)],
        ["asin", *SCALED_FEATURE_COLUMNS],
    )


@pytest.mark.parametrize(
    ("job", "features"),
    [
        (segmentation.top_product_segments, TOP_PRODUCT_FEATURES),
        (segmentation.catalog_segments, SCALED_CLUSTER_FEATURES),
    ],
    ids=["top-products", "catalog"],
)
def test_segments_are_converged_compact_and_numbered_by_revenue(
    spark, small_shop, job, features
):
    segments = job(spark, small_shop)
    assert_matches_sql(
        segments.drop("cluster"),
        connect(small_shop),
        f"SELECT asin, {', '.join(SCALED_FEATURE_COLUMNS)} FROM ({features})",
    )
    pdf = segments.toPandas()
    points = pdf[list(SCALED_FEATURE_COLUMNS)].to_numpy()
    means = pdf.groupby("cluster")[list(SCALED_FEATURE_COLUMNS)].mean()
    center_distances = distances(points, means)
    assigned_distances = center_distances[np.arange(len(points)), pdf["cluster"]]
    assert list(means.index) == [0, 1, 2, 3, 4]
    assert means["revenue_scaled"].is_monotonic_decreasing
    assert (assigned_distances - center_distances.min(axis=1)).max() <= 0.001
    assert (assigned_distances**2).sum() <= sum_squared_deviations(points) / 2


def test_well_separated_clusters_are_recovered_regardless_of_partitioning(spark):
    rng = np.random.default_rng(5)
    true_labels = rng.integers(0, 5, size=400)
    centers = np.array([[1, 0, 0], [0.8, 1, 0], [0.5, 0, 1], [0.2, 1, 1], [0, 0, 0]])
    products = create_products_df(
        spark, centers[true_labels] + rng.normal(scale=0.01, size=(400, 3))
    )
    for df in (products.coalesce(1), products.repartition(7)):
        assert [
            cluster
            for _, cluster in sorted(rows(assign_segments(df), "asin", "cluster"))
        ] == list(true_labels)


def test_cluster_count_does_not_exceed_distinct_points(spark):
    products = create_products_df(
        spark, [(1, 0, 0)] + [(0.5, 0, 0)] * 300 + [(0.499, 0, 0), (0, 1, 1)]
    )
    assert {row.cluster for row in assign_segments(products).collect()} == {0, 1, 2, 3}
    sweep = sweep_segment_counts(products, range(2, 7)).collect()
    assert [(row.k, len(row.centers)) for row in sweep] == [(2, 2), (3, 3), (4, 4)]


def test_sweep_selects_lowest_cost_restart(spark):
    products = create_products_df(spark, np.random.default_rng(6).random((60, 3)))
    single_run_costs = [
        sweep_segment_counts(products, [6], seed).first().cost for seed in (1, 2)
    ]
    assert single_run_costs[0] != single_run_costs[1]
    assert sweep_segment_counts(products, [6], seed=1, starts=2).first().cost == min(
        single_run_costs
    )


def test_sweep_reports_converged_centers_and_correct_cost(spark, small_shop):
    points = (
        connect(small_shop)
        .sql(SCALED_CLUSTER_FEATURES)
        .df()[list(SCALED_FEATURE_COLUMNS)]
        .to_numpy()
    )
    sweep = segmentation.segment_count_sweep(spark, small_shop).collect()
    assert [(row.k, row.products, len(row.centers)) for row in sweep] == [
        (k, len(points), k) for k in range(2, 11)
    ]
    for row in sweep:
        center_distances = distances(points, row.centers)
        means = [
            points[center_distances.argmin(axis=1) == cluster].mean(axis=0)
            for cluster in range(row.k)
        ]
        np.testing.assert_allclose(row.centers, means, atol=0.001)
        assert row.centers == sorted(row.centers, reverse=True)
        assert row.cost == pytest.approx((center_distances.min(axis=1) ** 2).sum())
        assert row.k < 5 or row.cost <= sum_squared_deviations(points) / 2


def test_segment_keywords_match_segment_assignments(spark, small_shop):
    segments = segmentation.top_product_segments(spark, small_shop).toPandas()
    connection = connect(small_shop)
    connection.register("segments", segments)
    members_query = "SELECT cluster, list(asin ORDER BY asin) AS members FROM segments GROUP BY cluster"
    expected = (
        f"FROM ({KEYWORDS_OF_GIVEN_SEGMENTS}) JOIN ({members_query}) USING (cluster)"
    )
    assert_matches_sql(
        text_mining.segment_keywords(spark, small_shop), connection, expected
    )


def test_keywords_and_members_can_be_filtered_by_cluster(spark, unruly_shop):
    segments = scoring.kmeans_clusters(spark, unruly_shop).toPandas()
    connection = connect(unruly_shop)
    members = segments[segments["cluster"] == 1]
    connection.register("segments", members)
    assert_matches_sql(
        wording.cluster_keywords(spark, unruly_shop, cluster=1),
        connection,
        KEYWORDS_OF_GIVEN_SEGMENTS,
    )
    products = get_products_by_keys(
        Inputs(spark, unruly_shop).meta(), list(members["asin"])
    )
    assert_same_rows(
        rows(scoring.cluster_members(spark, unruly_shop, cluster=1).drop("cluster")),
        rows(products),
    )


def test_profiles_summarise_catalog_segments(spark, unruly_shop):
    connection = connect(unruly_shop)
    connection.register(
        "segments", segmentation.catalog_segments(spark, unruly_shop).toPandas()
    )
    mean_exprs = ", ".join(
        f"avg({name}) AS {name}_mean"
        for name in ("price", "sales_rank", "revenue", "good_reviews", "bad_reviews")
    )
    expected = f"""{TABLES}
        SELECT cluster, count(*) AS products, {mean_exprs}, first(asin ORDER BY round(revenue, 6) DESC, asin) AS top_asin
        FROM {with_revenue_score(ALL_PRODUCTS)} JOIN segments USING (asin) GROUP BY cluster"""
    assert_matches_sql(
        segmentation.segment_profiles(spark, unruly_shop), connection, expected
    )
