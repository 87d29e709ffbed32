"""DuckDB reference queries for the aggregation and sorting steps."""

from starsift.plans.shared_sql import HAS_BRAND, TABLES, ranked

REVIEWS_PER_PRODUCT = "SELECT asin, count(*) AS reviews FROM reviews GROUP BY asin"

MEAN_RATE_PER_AUTHOR = f"""{TABLES}
SELECT reviewerID, avg(helpful_rate) AS helpful_rate_mean FROM rated GROUP BY reviewerID"""

HELPFUL_VOTES_PER_AUTHOR = """
SELECT reviewerID, sum(helpful[1])::BIGINT AS helpful_pos_sum FROM reviews WHERE helpful[1] <> 0 GROUP BY reviewerID"""

MEAN_RATING_WITH_COUNT = f"""{TABLES}
SELECT asin, overall_mean_product, reviews_count_product FROM per_product WHERE asin IS NOT NULL"""

CATALOG_MEANS = f"{TABLES} SELECT avg(known_price) AS price_mean, avg(sales_rank) AS sales_rank_mean FROM products"

REVIEW_NULL_COUNTS = (
    r"""SELECT count(*) - count(COLUMNS('(.*)')) AS "\1" FROM reviews"""
)

REVIEW_VOLUME_BY_BRAND = f"""{TABLES}
SELECT brand, count(*) AS reviews_count_product, CASE WHEN count(DISTINCT asin) = 1 THEN min(asin) END AS asin,
       count(DISTINCT asin) AS records
FROM reviews JOIN filled USING (asin) WHERE {HAS_BRAND} GROUP BY brand"""

BRANDS_WITH_TEN_REVIEWS = (
    f"FROM ({REVIEW_VOLUME_BY_BRAND}) WHERE reviews_count_product >= 10"
)

PRODUCTS_BY_REVIEW_COUNT = (
    f"{REVIEWS_PER_PRODUCT} ORDER BY count(*) DESC, asin NULLS FIRST"
)

AUTHORS_BY_HELPFULNESS = f"""
FROM ({MEAN_RATE_PER_AUTHOR}) JOIN ({HELPFUL_VOTES_PER_AUTHOR}) USING (reviewerID)
ORDER BY round(helpful_rate_mean, 6) DESC NULLS LAST, helpful_pos_sum DESC, reviewerID"""

MOST_VOTED_REVIEWS = ranked(
    "SELECT _id, asin, helpful[1] AS helpful_pos FROM reviews",
    "helpful_pos DESC NULLS LAST, _id",
    100,
)
