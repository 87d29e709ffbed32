"""DuckDB SQL reference queries for the scorecards and rollups."""

from starsift.plans.shared_sql import (
    HAS_VALID_TIMESTAMP,
    REVIEW_DATE,
    HAS_BRAND,
    TABLES,
    ranked,
)

REVIEW_POLARITY_COUNTS = f"""{TABLES}
SELECT asin, count(*) FILTER (rating > 3) AS good_reviews, count(*) FILTER (rating < 3) AS bad_reviews,
       count(*) FILTER (rating = 3) AS neutral_reviews, count(*) FILTER (rating IS NULL) AS unrated_reviews
FROM rated WHERE asin IS NOT NULL GROUP BY asin"""

PRODUCT_SCORECARD = f"""{TABLES}
SELECT asin, price, sales_rank, count(_id) AS review_count, count(DISTINCT reviewerID) AS reviewers,
       avg(rating) AS overall_mean, coalesce(sum(helpful_pos), 0)::BIGINT AS helpful_pos_sum,
       min(unixReviewTime) AS first_review_time, max(unixReviewTime) AS last_review_time
FROM filled LEFT JOIN rated USING (asin) GROUP BY asin, price, sales_rank"""

BRAND_SCORECARD = f"""{TABLES}
SELECT brand, products, sales_rank_mean, coalesce(reviews, 0) AS reviews_count_brand,
       overall_mean_brand, price_mean, top_asin
FROM (
    SELECT brand, count(*) AS products, avg(sales_rank) AS sales_rank_mean,
           first(asin ORDER BY reviews_count_product DESC, asin) FILTER (reviews_count_product > 0) AS top_asin
    FROM filled LEFT JOIN per_product USING (asin) WHERE {HAS_BRAND} GROUP BY brand
) LEFT JOIN (
    SELECT brand, count(*) AS reviews, avg(rating) AS overall_mean_brand, avg(price) AS price_mean
    FROM rated JOIN filled USING (asin) GROUP BY brand
) USING (brand)"""

REVIEWER_SCORECARD = f"""{TABLES}
SELECT reviewerID, count(*) AS reviews_count_reviewer, count(DISTINCT asin) AS products,
       count(DISTINCT brand) FILTER ({HAS_BRAND}) AS brands, avg(rating) AS overall_mean,
       avg(helpful_rate) AS helpful_rate_mean, coalesce(sum(helpful_pos), 0)::BIGINT AS helpful_pos_sum
FROM rated LEFT JOIN filled USING (asin) WHERE reviewerID IS NOT NULL GROUP BY reviewerID"""

EXACT_BRAND_REACH = f"""{TABLES}
SELECT brand, count(*) AS reviews_count_brand, count(DISTINCT reviewerID) AS reviewers
FROM reviews JOIN filled USING (asin) WHERE {HAS_BRAND} GROUP BY brand"""

IMPUTATION_EFFECT_BY_BRAND = f"""{TABLES}
SELECT *,
       CASE WHEN known_mean IS NOT NULL THEN row_number() OVER by_known END AS known_place,
       CASE WHEN filled_mean IS NOT NULL THEN row_number() OVER by_filled END AS filled_place
FROM (
    SELECT brand, count(*) AS products, count(*) - count(known) AS missing_ranks,
           avg(known) AS known_mean, avg(sales_rank) AS filled_mean
    FROM filled JOIN (SELECT asin, sales_rank AS known FROM products) USING (asin) WHERE {HAS_BRAND} GROUP BY brand
)
WINDOW by_known AS (ORDER BY round(known_mean, 6) NULLS LAST, brand),
       by_filled AS (ORDER BY round(filled_mean, 6) NULLS LAST, brand)"""

_CATEGORY_RANKS = """
    FROM (
        SELECT asin, unnest(map_keys(salesRank)) AS category, unnest(map_values(salesRank)) AS sales_rank FROM products
    )
    WHERE sales_rank IS NOT NULL"""

CATEGORY_BEST_SELLERS = f"""{TABLES}
SELECT category, place, asin, sales_rank, coalesce(reviews_count_product, 0) AS review_count,
       overall_mean_product AS overall_mean
FROM ({ranked(_CATEGORY_RANKS, "sales_rank, asin", 100, per="category")}) LEFT JOIN per_product USING (asin)"""

CATEGORY_RATING_ROLLUP = f"""{TABLES}, nodes AS (
    SELECT DISTINCT asin, array_to_string(path[1:depth], ' > ') AS category_path, depth::INT AS depth
    FROM (
        SELECT *, unnest(generate_series(1, len(path))) AS depth
        FROM (SELECT asin, unnest(categories) AS path FROM products)
    )
    WHERE list_count(path[1:depth]) = depth
)
SELECT category_path, depth, count(DISTINCT asin) AS products, count(_id) AS review_count, avg(rating) AS overall_mean
FROM nodes LEFT JOIN rated USING (asin) GROUP BY category_path, depth"""

MONTHLY_REVIEW_TREND = f"""{TABLES}
SELECT month_start, count(*) AS review_count, (sum(count(*)) OVER (ORDER BY month_start))::BIGINT AS reviews_so_far,
       avg(rating) AS overall_mean, avg(helpful_rate) AS helpful_rate_mean
FROM (SELECT *, date_trunc('month', {REVIEW_DATE})::DATE AS month_start FROM rated WHERE {HAS_VALID_TIMESTAMP}) GROUP BY month_start"""

PRODUCT_RATING_DROPS = f"""{TABLES}, dated AS (
    SELECT asin, {REVIEW_DATE} AS day, rating, avg(rating) OVER (PARTITION BY asin) AS usual
    FROM rated WHERE asin IS NOT NULL AND rating IS NOT NULL AND {HAS_VALID_TIMESTAMP}
)
SELECT asin, any_value(usual) AS overall_mean, period_start, count(*) AS period_reviews, avg(rating) AS period_mean,
       sum(usual - rating) AS shortfall
FROM (SELECT DISTINCT asin, day AS period_start FROM dated) JOIN dated USING (asin)
WHERE day - period_start BETWEEN 0 AND 29 GROUP BY asin, period_start HAVING round(shortfall, 6) > 0
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY round(shortfall, 6) DESC, period_start) = 1"""
