"""Test physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from starsift.plans import cleaning, overviews, rankings, statistics, text_mining
from starsift.plans.steps import preparation, scoring

REPORTS = [
    *(
        rankings.most_reviewed_products,
        rankings.most_active_reviewers,
        rankings.most_reviewed_brands,
    ),
    *(
        rankings.priciest_brands,
        rankings.best_rated_brands_cc,
        rankings.most_helpful_reviewers_cc,
    ),
    *(rankings.best_selling_products, rankings.best_selling_brands),
]
FORBIDDEN_OPERATORS = ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture
def plan_of(spark, small_shop, capsys, as_if_large):
    def explain(job):
        job(spark, small_shop).explain("formatted")
        plan = capsys.readouterr().out
        assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
        return plan

    return explain


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct(.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_top_k_reports_avoid_global_sort_forced_broadcast_and_text_columns(
    plan_of, report
):
    plan = plan_of(report)
    assert (
        "TakeOrderedAndProject" in plan
        and "rangepartitioning" not in plan
        and "Broadcast" not in plan
    )
    assert not get_scanned_columns(plan) & {
        "reviewText",
        "summary",
        "title",
        "description",
        "related",
    }


def test_column_pruning_applies_to_shared_aggregates(plan_of):
    assert get_scanned_columns(plan_of(rankings.most_reviewed_products)) == {"asin"}
    assert get_scanned_columns(plan_of(rankings.most_reviewed_brands)) == {
        "_id",
        "asin",
        "brand",
    }


@pytest.mark.parametrize(
    "job",
    [
        text_mining.review_tokens,
        text_mining.review_word_cloud,
        text_mining.review_five_gram_counts,
        text_mining.polarity_term_contrast,
    ],
    ids=lambda job: job.__name__,
)
def test_text_is_tokenised_once(plan_of, job):
    assert plan_of(job).count("split(") <= 1


@pytest.mark.parametrize(
    "job",
    [
        overviews.category_best_sellers,
        text_mining.complaint_phrases_by_product,
        text_mining.brand_keywords,
    ],
    ids=lambda job: job.__name__,
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [preparation.filter_product, text_mining.helpful_negative_reviews],
    ids=lambda job: job.__name__,
)
def test_product_filter_is_pushed_down_to_scan(plan_of, job):
    assert re.search(r"PushedFilters: .*EqualTo\(asin,", plan_of(job))


def test_review_join_with_large_catalog_is_salted(plan_of):
    assert re.search(
        r"hashpartitioning\(asin#\d+, _salt#", plan_of(statistics.review_feature_table)
    )


def test_global_ranking_avoids_single_partition(plan_of):
    assert "SinglePartition" not in plan_of(rankings.product_rating_ranking)


def test_catalog_is_scanned_once_excluding_brand_encoding(plan_of):
    assert plan_of(cleaning.catalog_null_profile).count("meta.parquet") == 1
    assert plan_of(cleaning.prepare_catalog).count("meta.parquet") == 1


def test_top_products_are_selected_before_catalog_deduplication(plan_of):
    # The formatted plan lists operator details bottom-up, starting from the scans.
    details = plan_of(scoring.most_reviewed_catalog).split("\n\n", 1)[1]
    assert details.count("meta.parquet") == 1 and details.index("Join") < details.index(
        "max_by(title"
    )


@pytest.mark.parametrize(
    "job", [statistics.feature_histograms, statistics.feature_pair_density]
)
def test_feature_binning_scans_reviews_once(plan_of, job):
    assert plan_of(job).count("reviews.parquet") == 1
