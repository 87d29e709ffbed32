"""DuckDB reference queries for the cleaning steps."""

from starsift.plans.shared_sql import (
    SALES_RANK,
    HELPFUL_RATE,
    HAS_BRAND,
    TABLES,
    two_decimals,
)

FLAT_CATALOG_ROWS = "SELECT asin, title, brand, description, price FROM meta"

BLANKS_AS_NULL = """
SELECT _id, nullif(title, '') AS title, nullif(brand, '') AS brand, nullif(description, '') AS description FROM meta"""

FILLED_TEXT = f"""
SELECT _id, coalesce(title, 'No Title') AS title, coalesce(brand, 'No Brand') AS brand,
       coalesce(description, 'No Description') AS description
FROM ({BLANKS_AS_NULL})"""

CATEGORY_RANKS = f"SELECT _id, {SALES_RANK} AS sales_rank FROM meta"

RANKED_PRODUCTS = (
    f"{TABLES} SELECT asin, title, brand, description, price, sales_rank FROM products"
)

FILLED_PRICES = f"{TABLES} SELECT asin, price FROM filled"

FILLED_RANKS = f"{TABLES} SELECT asin, sales_rank FROM filled"

COMPLETE_PRODUCTS = f"""{TABLES}
SELECT asin, brand, price, sales_rank FROM products WHERE brand IS NOT NULL AND known_price + sales_rank IS NOT NULL"""

BRANDED_PRODUCTS = f"{TABLES} SELECT asin, brand FROM products WHERE {HAS_BRAND}"

BRAND_CODES = f"{TABLES} FROM codes"

UNFILLED_CATALOG = f"{TABLES} SELECT asin, title, brand, description, known_price AS price, sales_rank FROM products"

BAD_REVIEWS = "SELECT _id, asin, reviewerID, overall FROM reviews WHERE overall < 3"

REVIEWS_OF_TOP_PRODUCT = f"{TABLES} FROM reviews SEMI JOIN chosen USING (asin)"

HELPFUL_RATES = f"SELECT _id, {HELPFUL_RATE} AS helpful_rate FROM reviews"

HELPFUL_VOTES = "SELECT _id, helpful[1] AS helpful_pos FROM reviews"

TWO_DECIMAL_RATES = f"SELECT _id, {two_decimals(HELPFUL_RATE)} AS rate_text, rate_text::DOUBLE AS rate FROM reviews"
