"""DuckDB reference queries for the read and export steps."""

from starsift.plans.rankings_sql import BEST_RATED_BRANDS, BEST_SELLING_PRODUCTS

STORED_REVIEWS = "SELECT * FROM reviews"

EXPORTED_BEST_RATED_BRANDS = f"SELECT * EXCLUDE (place) FROM ({BEST_RATED_BRANDS})"

EXPORTED_BEST_SELLING_PRODUCTS = (
    f"SELECT * EXCLUDE (place) FROM ({BEST_SELLING_PRODUCTS})"
)
