"""End-to-end tests on a synthetic dataset of five products and seven reviews, small enough to verify by hand."""

import math
from datetime import date

import pytest

from starsift import Database
from starsift.functions.catalog import MAIN_CATEGORY
from starsift.plans import (
    cleaning,
    overviews,
    rankings,
    segmentation,
    statistics,
    text_mining,
)
from tests.comparison import assert_same_rows, rows
from tests.samples import make_line_records, write_database

PRODUCT_FIELDS = ("asin", "title", "brand", "price", "salesRank", "description")
PRODUCTS = [
    ("X1", "Camp Knife", "Acme", 10.0, {MAIN_CATEGORY: 1}, "<b>Sharp</b> steel blade."),
    ("X2", "", "Acme", 40.0, {MAIN_CATEGORY: 4}, None),
    ("X3", "Tent", "", None, {"Toys": 9}, ""),
    ("X4", "Rope", "B &amp; C", math.nan, None, "Don't cut the rope"),
    ("0123", "Mat", None, 25.0, {MAIN_CATEGORY: 6}, "Soft mat"),
]
REVIEW_FIELDS = ("asin", "reviewerID", "overall", "helpful", "summary", "reviewText")
REVIEWS = [
    ("X1", "U1", 5.0, [1, 2], "Great", "Works well"),
    (
        "X1",
        "U2",
        1.0,
        [1, 32],
        "Not good",
        "The <i>blade</i> doesn't lock &amp; the re-made clip broke.",
    ),
    ("X1", "U3", 3.0, [0, 0], None, None),
    ("X2", "U1", 4.0, [0, 0], "Fine", ""),
    ("X3", "U3", 2.0, [0, 4], "Leaks", "Wet floor"),
    ("X4", "U4", 5.0, [3, 3], "Strong", "Holds"),
    ("X9", "U4", 4.0, [2, 2], "Good", "Has no catalogue row"),
]

EXPECTED_REPORTS = {
    rankings.most_reviewed_products: [
        ("X1", 3),
        ("X2", 1),
        ("X3", 1),
        ("X4", 1),
        ("X9", 1),
    ],
    rankings.most_active_reviewers: [("U1", 2), ("U3", 2), ("U4", 2), ("U2", 1)],
    rankings.most_reviewed_brands: [("Acme", 4), ("B &amp; C", 1)],
    rankings.priciest_brands: [("B &amp; C", 25.0), ("Acme", 17.5)],
    rankings.priciest_brands_cc: [("Acme", "17.50", 17.5)],
    rankings.best_rated_products: [
        ("X4", 5.0, 1),
        ("X2", 4.0, 1),
        ("X9", 4.0, 1),
        ("X1", 3.0, 3),
        ("X3", 2.0, 1),
    ],
    rankings.best_rated_brands: [("B &amp; C", 5.0, 1), ("Acme", 3.25, 4)],
    rankings.most_helpful_reviewers: [
        ("U4", 100.0, 5),
        ("U1", 25.0, 1),
        ("U2", 3.125, 1),
    ],
    rankings.least_helpful_reviewers_cc: [
        ("U2", 3.12, 1),
        ("U1", 25.0, 1),
        ("U4", 100.0, 5),
    ],
    rankings.best_selling_products: [
        ("X1", 1),
        ("X3", 3),
        ("X4", 3),
        ("X2", 4),
        ("0123", 6),
    ],
    rankings.best_selling_products_cc: [("X1", 1), ("X2", 4), ("0123", 6)],
    rankings.best_selling_brands: [("Acme", 2.5), ("B &amp; C", 3.0)],
    rankings.best_selling_brands_cc: [("Acme", "2.50")],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_database(
        tmp_path_factory.mktemp("worked"),
        meta=[dict(zip(PRODUCT_FIELDS, product)) for product in PRODUCTS],
        reviews=[dict(zip(REVIEW_FIELDS, review)) for review in REVIEWS],
        stop_words=[{"word": word} for word in ("the", "not", "doesn't")],
        review_lines=make_line_records(
            ['{"_id": "new", "asin": "X4", "reviewerID": "U2", "overall": 1}', "{"]
        ),
        meta_lines=make_line_records(
            ["{'asin': 'X1', 'brand': 'B &amp; C', 'price': 70.0}", "open('x')"]
        ),
    )


@pytest.mark.parametrize("report", EXPECTED_REPORTS, ids=lambda report: report.__name__)
def test_reports_are_sorted_by_rank(spark, shop, report):
    assert rows(report(spark, shop)) == [
        (rank, *row) for rank, row in enumerate(EXPECTED_REPORTS[report], start=1)
    ]


def test_cleaned_catalog(spark, shop):
    assert_same_rows(
        rows(
            cleaning.prepare_catalog(spark, shop),
            "asin",
            "title",
            "brand",
            "price",
            "sales_rank",
            "brand_cat",
        ),
        [
            ("0123", "Mat", "No Brand", 25.0, 6, 1),
            ("X1", "Camp Knife", "Acme", 10.0, 1, 2),
            ("X2", "No Title", "Acme", 40.0, 4, 2),
            ("X3", "Tent", "No Brand", 25.0, 3, 1),
            ("X4", "Rope", "B &amp; C", 25.0, 3, 3),
        ],
    )


def test_revenue_uses_mean_rank_of_reviewed_products(spark, shop):
    revenue = dict(
        rows(segmentation.top_product_revenue(spark, shop), "asin", "revenue")
    )
    assert revenue == pytest.approx(
        {"X1": 10.0, "X2": 13.436439, "X3": 12.080627, "X4": 12.080627}
    )
    assert rows(segmentation.top_product_segments(spark, shop)) == [
        ("X1", 0.0, 0.0, 0.0, 0)
    ]


def test_complaint_phrases_default_to_most_reviewed_product(spark, shop):
    tokens = "Not good The blade doesnt lock amp remade clip broke".split()
    expected = [("X1", " ".join(tokens[start : start + 5]), 1) for start in range(6)]
    assert_same_rows(rows(text_mining.product_complaint_phrases(spark, shop)), expected)
    assert text_mining.product_complaint_phrases(spark, shop, asin="X3").isEmpty()


def test_feature_terms_for_default_and_explicit_asin(spark, shop):
    assert rows(text_mining.product_feature_terms(spark, shop)) == [
        ("X1", 1, "blade", 1, 3),
        ("X1", 2, "steel", 1, 3),
    ]
    assert rows(text_mining.product_feature_terms(spark, shop, asin="0123")) == [
        ("0123", 1, "mat", 1, 0)
    ]


def test_range_filter_bounds_are_inclusive(spark, shop):
    assert rows(rankings.brand_rank_range(spark, shop, low=3, high=None)) == [
        ("B &amp; C", 3.0, 1, "X4")
    ]
    assert rankings.brand_rank_range(spark, shop, low=None, high=None).count() == 2
    sheets_df = rankings.dashboard_sheets(spark, shop, max_rank=2.5)
    assert rows(sheets_df.filter("sheet = 'df_10'"), "entity") == [("Acme",)]
    assert sheets_df.filter("sheet = 'df_9'").count() == 5


def test_export_writes_one_file_per_report(spark, shop, tmp_path):
    rankings.ranking_reports_export(spark, shop, str(tmp_path))
    assert {file.name for file in tmp_path.glob("*.csv")} == {
        f"df_{n}.csv" for n in range(1, 11)
    }
    expected = (
        "brand,overall_mean_brand,reviews_count_brand\nB &amp; C,5.0,1\nAcme,3.25,4\n"
    )
    assert (tmp_path / "df_6.csv").read_text() == expected


def test_dashboard_refresh_compares_merged_collections_with_previous_export(
    spark, shop, tmp_path
):
    store_dir, new_dir, old_dir = (
        str(tmp_path / name) for name in ("store", "new", "old")
    )
    first_run = rows(
        rankings.dashboard_refresh_run(spark, shop, store_dir, new_dir, old_dir)
    )
    by_sheet = {
        name: sorted(row[1:] for row in first_run if row[0] == name)
        for name in ("df_3", "df_4")
    }
    assert by_sheet["df_3"] == [
        (1, "B &amp; C", 5.0, None, 2, 1.0, None),
        (2, "Acme", 1.0, None, 1, 4.0, None),
    ]
    # Three reviews at the new price of 70, and two at the new mean price of 45.
    assert by_sheet["df_4"] == [
        (1, "B &amp; C", 60.0, None, 1, 25.0, None),
        (2, "Acme", 40.0, None, 2, 17.5, None),
    ]
    assert_same_rows(
        rows(rankings.dashboard_refresh_run(spark, shop, store_dir, new_dir, old_dir)),
        first_run,
    )

    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.csv")}
    assert_same_rows(
        rows(rankings.exported_dashboard(spark, new_dir, old_dir)), first_run
    )
    assert len(mtimes) == 20 and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items()
    )


def test_jobs_use_configured_sales_rank_category(spark, shop):
    toys_db = Database(shop, category="Toys")
    assert rows(rankings.best_selling_products_cc(spark, toys_db)) == [(1, "X3", 9)]
    assert set(
        rows(segmentation.top_product_revenue(spark, toys_db), "sales_rank")
    ) == {(9,)}


def test_pair_correlations_and_feature_histograms(spark, tmp_path):
    toys = [("A", 1.0, 1.0), ("B", 2.0, 5.0), ("C", 3.0, 3.0)]
    meta = [
        {"asin": asin, "price": price, "salesRank": {"Toys": 1}}
        for asin, price, _ in toys
    ]
    reviews = [
        {"asin": asin, "overall": rating, "helpful": [0, 0], "unixReviewTime": 0}
        for asin, _, rating in toys
    ]
    db = Database(write_database(tmp_path, meta=meta, reviews=reviews), category="Toys")
    assert_same_rows(
        rows(statistics.pair_correlations(spark, db, "price:overall")),
        [("price", "overall", 0.5, 3)],
    )
    assert_same_rows(
        rows(
            statistics.feature_histograms(spark, db, bins=2).filter(
                "feature IN ('overall', 'sales_rank')"
            )
        ),
        [
            ("overall", 1, 1.0, 3.0, 1),
            ("overall", 2, 3.0, 5.0, 2),
            ("sales_rank", 2, 1.0, 1.0, 3),
        ],
    )
    with pytest.raises(ValueError, match="pairs of the features"):
        statistics.pair_correlations(spark, db, [("price", "colour")])


def test_scorecards(spark, shop):
    assert_same_rows(
        rows(overviews.brand_scorecard(spark, shop)),
        [
            ("Acme", 2, 2.5, 4, 3.25, 17.5, "X1"),
            ("B &amp; C", 1, 3.0, 1, 5.0, 25.0, "X4"),
        ],
    )
    assert_same_rows(
        rows(
            overviews.product_scorecard(spark, shop),
            "asin",
            "reviewers",
            "review_count",
            "overall_mean",
        ),
        [
            ("0123", 0, 0, None),
            ("X1", 3, 3, 3.0),
            ("X2", 1, 1, 4.0),
            ("X3", 1, 1, 2.0),
            ("X4", 1, 1, 5.0),
        ],
    )
    assert_same_rows(
        rows(overviews.reviewer_scorecard(spark, shop)),
        [
            *(("U1", 2, 2, 1, 4.5, 25.0, 1), ("U2", 1, 1, 1, 1.0, 3.125, 1)),
            *(("U3", 2, 2, 1, 2.5, 0.0, 0), ("U4", 2, 2, 1, 4.5, 100.0, 5)),
        ],
    )


def test_brand_rating_effect_reports_explained_variance_ratio(spark, shop):
    # Ratings 5, 1, 3, 4 and 5 (mean 3.6) have a total sum of squares of 11.2; brand means 3.25 and 5 explain 2.45.
    assert_same_rows(
        rows(statistics.brand_rating_effect(spark, shop)), [(5, 2, 3.6, 2.45 / 11.2)]
    )


def test_quality_audit_detects_unknown_product_and_missing_values(spark, shop):
    assert_same_rows(
        rows(cleaning.collection_quality_audit(spark, shop).filter("failing > 0")),
        [
            ("review_unknown_product", 1, 7),
            ("product_missing_price", 2, 5),
            ("product_missing_rank", 2, 5),
        ],
    )


def test_revenue_at_risk_uses_wilson_lower_bound_of_negative_review_rate(spark, shop):
    # The 95% Wilson lower bounds for 1/1 and 1/2 are 0.2065 and 0.0945, and the mean rank is 3.4.
    at_risk = rows(
        segmentation.products_to_improve(spark, shop), "asin", "revenue_at_risk"
    )
    assert dict(at_risk) == pytest.approx(
        {"X3": 25 * math.exp(-2 / 3.4) * 0.2065, "X1": 10 * 0.0945}, rel=1e-3
    )


def test_collocations_are_scored_by_log_likelihood_ratio(spark, tmp_path):
    reviews = [
        {"summary": text} for text in ("tent pole", "tent pole", "tent pole", "dry bag")
    ]
    expected_score = 2 * (3 * math.log(4 / 3) + math.log(4))
    collocations_df = text_mining.review_collocations(
        spark, write_database(tmp_path, reviews=reviews)
    )
    assert_same_rows(
        rows(collocations_df),
        [(1, "dry bag", 1, expected_score), (2, "tent pole", 3, expected_score)],
    )


def test_advertised_feature_ratings_include_only_features_mentioned_in_reviews(
    spark, shop
):
    assert rows(text_mining.advertised_feature_ratings(spark, shop)) == [
        ("X1", "blade", 1, 0, 1, 1.0, 4.0)
    ]


def test_rating_drops_use_30_day_window(spark, tmp_path):
    history = [
        ("A", 0, 5.0),
        ("A", 40, 2.0),
        ("A", 69, 1.0),
        ("A", 70, 3.0),
        ("A", 200, 4.0),
        ("B", 1, 2.0),
    ]
    reviews = [
        {"asin": asin, "unixReviewTime": day * 86_400, "overall": rating}
        for asin, day, rating in history
    ]
    rating_drops_df = overviews.product_rating_drops(
        spark, write_database(tmp_path, reviews=reviews)
    )
    assert rows(rating_drops_df) == [("A", 3.0, date(1970, 2, 10), 2, 1.5, 3.0)]
