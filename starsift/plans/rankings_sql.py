"""DuckDB SQL reference queries for the ranking reports."""

from starsift.plans.shared_sql import HAS_BRAND, TABLES, ranked, two_decimals

_BRANDED_REVIEWS = f"rated JOIN filled USING (asin) WHERE {HAS_BRAND}"
_BRANDED_REVIEWS_CC = "rated JOIN products USING (asin) WHERE brand <> ''"


def _helpfulness_ranking_sql(rate_expr: str, direction: str) -> str:
    reviewers_sql = f"""
        SELECT reviewerID, avg({rate_expr}) AS helpful_rate_mean, sum(helpful_pos)::BIGINT AS helpful_pos_sum
        FROM rated WHERE reviewerID IS NOT NULL GROUP BY reviewerID HAVING bool_or(helpful_pos <> 0)"""
    order_by = f"round(helpful_rate_mean, 6) {direction} NULLS LAST, helpful_pos_sum {direction}, reviewerID"
    return TABLES + ranked(reviewers_sql, order_by, 100)


def _union_reports(*reports: tuple[str, str, str, str]) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT 'df_{number}' AS report, place, {entity} AS entity,
               {measure_1}::DOUBLE AS measure_1, {measure_2}::DOUBLE AS measure_2
        FROM ({query})"""
        for number, (query, entity, measure_1, measure_2) in enumerate(reports, start=1)
    )


MOST_REVIEWED_PRODUCTS = TABLES + ranked(
    "SELECT asin, reviews_count_product FROM per_product",
    "reviews_count_product DESC, asin NULLS FIRST",
    100,
)
MOST_ACTIVE_REVIEWERS = ranked(
    "SELECT reviewerID, count(*) AS reviews_count_reviewer FROM reviews GROUP BY reviewerID",
    "reviews_count_reviewer DESC, reviewerID NULLS FIRST",
    100,
)
MOST_REVIEWED_BRANDS = TABLES + ranked(
    f"SELECT brand, count(*) AS reviews_count_brand FROM {_BRANDED_REVIEWS} GROUP BY brand",
    "reviews_count_brand DESC, brand",
    50,
)
PRICIEST_BRANDS = TABLES + ranked(
    f"SELECT brand, avg(price) AS price_mean FROM {_BRANDED_REVIEWS} GROUP BY brand",
    "round(price_mean, 6) DESC NULLS LAST, brand",
    50,
)
BEST_RATED_PRODUCTS = TABLES + ranked(
    "SELECT asin, overall_mean_product, reviews_count_product FROM per_product WHERE asin IS NOT NULL",
    "round(overall_mean_product, 6) DESC NULLS LAST, reviews_count_product DESC, asin",
    100,
)
BEST_RATED_BRANDS = TABLES + ranked(
    f"SELECT brand, avg(rating) AS overall_mean_brand, count(*) AS reviews_count_brand FROM {_BRANDED_REVIEWS} GROUP BY brand",
    "round(overall_mean_brand, 6) DESC NULLS LAST, reviews_count_brand DESC, brand",
    100,
)
MOST_HELPFUL_REVIEWERS = _helpfulness_ranking_sql("helpful_rate", "DESC")
LEAST_HELPFUL_REVIEWERS = _helpfulness_ranking_sql("helpful_rate", "ASC")
BEST_SELLING_PRODUCTS = TABLES + ranked(
    "SELECT asin, sales_rank FROM filled", "sales_rank NULLS LAST, asin", 100
)
BEST_SELLING_BRANDS = TABLES + ranked(
    f"SELECT brand, avg(sales_rank) AS sales_rank_mean FROM filled WHERE {HAS_BRAND} GROUP BY brand",
    "round(sales_rank_mean, 6) NULLS LAST, brand",
    50,
)

MOST_REVIEWED_BRANDS_CC = TABLES + ranked(
    f"SELECT brand, count(*) AS reviews_count_brand FROM {_BRANDED_REVIEWS_CC} GROUP BY brand",
    "reviews_count_brand DESC, brand",
    50,
)
PRICIEST_BRANDS_CC = TABLES + ranked(
    f"""SELECT brand, {two_decimals("avg(known_price)")} AS price_mean, avg(known_price) AS price_mean_unrounded
        FROM {_BRANDED_REVIEWS_CC} AND known_price IS NOT NULL GROUP BY brand""",
    "round(price_mean_unrounded, 6) DESC, brand",
    50,
)
BEST_RATED_PRODUCTS_CC = TABLES + ranked(
    f"""SELECT asin, {two_decimals("overall_mean_product")} AS overall_mean_product, reviews_count_product
        FROM per_product WHERE asin IS NOT NULL""",
    "overall_mean_product::DOUBLE DESC NULLS LAST, reviews_count_product DESC, asin",
    100,
)
BEST_RATED_BRANDS_CC = TABLES + ranked(
    f"""SELECT brand, {two_decimals("avg(rating)")} AS overall_mean_brand, count(*) AS reviews_count_brand
        FROM {_BRANDED_REVIEWS_CC} GROUP BY brand""",
    "overall_mean_brand::DOUBLE DESC NULLS LAST, reviews_count_brand DESC, brand",
    100,
)
MOST_HELPFUL_REVIEWERS_CC = _helpfulness_ranking_sql(
    two_decimals("helpful_rate") + "::DOUBLE", "DESC"
)
LEAST_HELPFUL_REVIEWERS_CC = _helpfulness_ranking_sql(
    two_decimals("helpful_rate") + "::DOUBLE", "ASC"
)
BEST_SELLING_PRODUCTS_CC = TABLES + ranked(
    "SELECT asin, sales_rank AS sales_rank_sports_etc FROM products WHERE sales_rank IS NOT NULL",
    "sales_rank_sports_etc, asin",
    100,
)
_KNOWN_BRAND_RANKS = """
    SELECT brand, sum(sales_rank)::DOUBLE / count(*) AS mean
    FROM products WHERE brand <> '' AND sales_rank IS NOT NULL GROUP BY brand"""
BEST_SELLING_BRANDS_CC = f"""{TABLES}
SELECT place, brand, {two_decimals("mean")} AS sales_rank_sports_etc_mean
FROM ({ranked(_KNOWN_BRAND_RANKS, "round(mean, 6), brand", 50)})"""

PRODUCT_RATING_RANKING = f"""{TABLES}
SELECT asin,
       row_number() OVER (
           ORDER BY round(overall_mean_product, 6) DESC NULLS LAST, reviews_count_product DESC, asin
       ) AS place,
       overall_mean_product, reviews_count_product
FROM per_product WHERE asin IS NOT NULL"""

ALL_REPORTS = _union_reports(
    (MOST_REVIEWED_PRODUCTS, "asin", "reviews_count_product", "NULL"),
    (MOST_ACTIVE_REVIEWERS, "reviewerID", "reviews_count_reviewer", "NULL"),
    (MOST_REVIEWED_BRANDS, "brand", "reviews_count_brand", "NULL"),
    (PRICIEST_BRANDS, "brand", "price_mean", "NULL"),
    (BEST_RATED_PRODUCTS, "asin", "overall_mean_product", "reviews_count_product"),
    (BEST_RATED_BRANDS, "brand", "overall_mean_brand", "reviews_count_brand"),
    (MOST_HELPFUL_REVIEWERS, "reviewerID", "helpful_rate_mean", "helpful_pos_sum"),
    (LEAST_HELPFUL_REVIEWERS, "reviewerID", "helpful_rate_mean", "helpful_pos_sum"),
    (BEST_SELLING_PRODUCTS, "asin", "sales_rank", "NULL"),
    (BEST_SELLING_BRANDS, "brand", "sales_rank_mean", "NULL"),
)
ALL_REPORTS_CC = _union_reports(
    (MOST_REVIEWED_PRODUCTS, "asin", "reviews_count_product", "NULL"),
    (MOST_ACTIVE_REVIEWERS, "reviewerID", "reviews_count_reviewer", "NULL"),
    (MOST_REVIEWED_BRANDS_CC, "brand", "reviews_count_brand", "NULL"),
    (PRICIEST_BRANDS_CC, "brand", "price_mean_unrounded", "NULL"),
    (BEST_RATED_PRODUCTS_CC, "asin", "overall_mean_product", "reviews_count_product"),
    (BEST_RATED_BRANDS_CC, "brand", "overall_mean_brand", "reviews_count_brand"),
    (MOST_HELPFUL_REVIEWERS_CC, "reviewerID", "helpful_rate_mean", "helpful_pos_sum"),
    (LEAST_HELPFUL_REVIEWERS_CC, "reviewerID", "helpful_rate_mean", "helpful_pos_sum"),
    (BEST_SELLING_PRODUCTS_CC, "asin", "sales_rank_sports_etc", "NULL"),
    (BEST_SELLING_BRANDS_CC, "brand", "sales_rank_sports_etc_mean", "NULL"),
)

DASHBOARD_SHEETS = f"""
SELECT sheet,
       (row_number() OVER (PARTITION BY sheet ORDER BY CASE
           WHEN sheet IN ('df_5', 'df_6', 'df_7') THEN -round(measure_2, 6)
           WHEN sheet IN ('df_8', 'df_9', 'df_10') THEN round(measure_1, 6)
           ELSE -round(measure_1, 6)
       END NULLS LAST, entity NULLS FIRST))::INT AS place,
       entity, measure_1, measure_2, records
FROM (
    SELECT report AS sheet, entity, sum(measure_1) AS measure_1, sum(measure_2) AS measure_2, count(*) AS records
    FROM ({ALL_REPORTS}) GROUP BY report, entity
)"""

BRAND_RANK_RANGE = f"""{TABLES}
SELECT brand, avg(sales_rank) AS sales_rank_mean, count(*) AS products,
       CASE WHEN count(*) = 1 THEN min(asin) END AS only_asin
FROM filled WHERE {HAS_BRAND} GROUP BY brand HAVING sales_rank_mean BETWEEN 1000 AND 100000"""
