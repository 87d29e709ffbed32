"""DuckDB reference queries for revenue scores and clustering features."""

from starsift.plans.shared_sql import TABLES, ranked

TOP_PRODUCTS = """
    filled JOIN (FROM per_product ORDER BY reviews_count_product DESC, asin NULLS FIRST LIMIT 100) USING (asin)"""
ALL_PRODUCTS = "filled LEFT JOIN per_product USING (asin)"


def with_revenue_score(products: str) -> str:
    """Build a subquery that adds a ``revenue`` score column to ``products``."""
    return f"(SELECT *, price * exp((1 - sales_rank) / nullif(avg(sales_rank) OVER (), 0)) AS revenue FROM {products})"


def with_scaled_features(products: str) -> str:
    """Build a subquery for the raw and min-max scaled clustering features."""
    scaled_columns = (
        f"""CASE WHEN min({column}) OVER () = max({column}) OVER () THEN 0
            ELSE ({column} - min({column}) OVER ()) / (max({column}) OVER () - min({column}) OVER ()) END AS {prefix}_scaled"""
        for column, prefix in (
            ("revenue", "revenue"),
            ("good_reviews", "good"),
            ("bad_reviews", "bad"),
        )
    )
    return f"""(
        SELECT asin, revenue, good_reviews, bad_reviews, {", ".join(scaled_columns)}
        FROM {with_revenue_score(products)} WHERE good_reviews > 0 AND bad_reviews > 0
    )"""


TOP_PRODUCT_REVENUE = f"""{TABLES}
SELECT asin, reviews_count_product, price, sales_rank, revenue FROM {with_revenue_score(TOP_PRODUCTS)}"""

TOP_PRODUCT_FEATURES = f"{TABLES} FROM {with_scaled_features(TOP_PRODUCTS)}"

CATALOG_REVENUE_SCORES = f"""{TABLES}
SELECT asin, price, sales_rank, revenue, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       row_number() OVER (ORDER BY round(revenue, 6) DESC NULLS LAST, asin) AS place
FROM {with_revenue_score("filled")}"""

PRODUCTS_TO_IMPROVE = TABLES + ranked(
    f"""SELECT asin, revenue, good_reviews, bad_reviews,
               (bad_reviews + 1.96 ^ 2 / 2 - 1.96 * sqrt(bad_reviews * good_reviews / decided + 1.96 ^ 2 / 4))
                   / (decided + 1.96 ^ 2) AS bad_share,
               revenue * bad_share AS revenue_at_risk
        FROM (SELECT *, good_reviews + bad_reviews AS decided FROM {with_revenue_score(ALL_PRODUCTS)}) WHERE bad_reviews > 0""",
    "round(revenue_at_risk, 6) DESC NULLS LAST, asin",
    100,
)
