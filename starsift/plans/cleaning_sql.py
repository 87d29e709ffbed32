"""DuckDB SQL reference queries for the cleaning jobs."""

from starsift.plans.shared_sql import SALES_RANK, TABLES

PREPARED_REVIEWS = f"{TABLES} SELECT * EXCLUDE (_id, helpful, rating) FROM rated"

PREPARED_CATALOG = (
    f"{TABLES} SELECT filled.*, brand_cat FROM filled JOIN codes USING (brand)"
)

CATALOG_NULL_PROFILE = TABLES + " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{name}' AS column_name, count(*) - count({name}) AS null_count, count(*) AS products
    FROM {table}"""
    for stage, table in (("before", "products"), ("after", "filled"))
    for name in ("asin", "title", "brand", "description", "price", "sales_rank")
)

_FAILURE_CONDITIONS = {
    "review_null_asin": "asin IS NULL",
    "review_null_reviewer": "reviewerID IS NULL",
    "review_unknown_product": "asin IS NOT NULL AND NOT EXISTS (FROM meta WHERE meta.asin = audited.asin)",
    "review_bad_rating": "(overall IN (1, 2, 3, 4, 5)) IS NOT TRUE",
    "review_bad_votes": "(len(helpful) = 2 AND helpful[1] BETWEEN 0 AND helpful[2]) IS NOT TRUE",
    "review_repeated": "_id NOT IN (SELECT id FROM (SELECT * EXCLUDE (_id), min(_id) AS id FROM reviews GROUP BY ALL))",
    "product_null_asin": "asin IS NULL",
    "product_repeated": "asin IS NOT NULL AND _id NOT IN (SELECT max(_id) FROM meta GROUP BY asin)",
    "product_missing_price": "price IS NULL OR isnan(price)",
    "product_missing_rank": f"{SALES_RANK} IS NULL",
}

QUALITY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{check}' AS check_name, count(*) FILTER (fails) AS failing, count(*) AS checked
    FROM (SELECT {condition} AS fails FROM {"reviews" if check.startswith("review") else "meta"} AS audited)"""
    for check, condition in _FAILURE_CONDITIONS.items()
)

REVIEWS_WITH_PRODUCTS = f"""{TABLES}
SELECT _id, asin, reviewerID, overall, summary, reviewText, title, brand, price, sales_rank
FROM reviews JOIN filled USING (asin)"""

TRIAL_DATABASES = f"""{TABLES}
SELECT trial, asin, coalesce(reviews_count_product, 0) AS review_count
FROM (SELECT asin, row_number() OVER (ORDER BY sha256(asin)) AS place FROM products)
JOIN (VALUES ('test', 1000), ('test2', 10000), ('test3', 50000)) AS trials(trial, size) ON place <= size
LEFT JOIN per_product USING (asin)"""
