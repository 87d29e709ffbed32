"""DuckDB reference queries for the scoring and scaling steps."""

from starsift.plans.segmentation_sql import (
    ALL_PRODUCTS,
    TOP_PRODUCTS,
    with_scaled_features,
    with_revenue_score,
)
from starsift.plans.shared_sql import IS_COMPLAINT, FEATURE_NAMES, TABLES

FEATURE_VECTORS = f"{TABLES} SELECT _id, [{', '.join(FEATURE_NAMES)}]::DOUBLE[] AS features FROM features"

MOST_REVIEWED_CATALOG = (
    f"{TABLES} SELECT filled.*, reviews_count_product FROM {TOP_PRODUCTS}"
)

CRITICISED_LISTINGS = f"""{TABLES}
SELECT asin, title, description FROM filled WHERE asin IN (SELECT asin FROM rated WHERE {IS_COMPLAINT})"""

DECAYED_PRICES = f"{TABLES} SELECT asin, price, sales_rank, revenue FROM {with_revenue_score('filled')}"

REVENUE_SCORES = f"{TABLES} SELECT asin, revenue FROM {with_revenue_score('filled')}"

CLUSTER_FEATURES = f"{TABLES} SELECT asin, revenue, good_reviews, bad_reviews FROM {with_scaled_features(ALL_PRODUCTS)}"

SCALED_CLUSTER_FEATURES = f"{TABLES} SELECT asin, revenue_scaled, good_scaled, bad_scaled FROM {with_scaled_features(ALL_PRODUCTS)}"
