"""DuckDB reference queries for the feature statistics jobs."""

from starsift.plans.shared_sql import FEATURE_NAMES, HAS_BRAND, TABLES, pearson

_FEATURE_VALUES_CTE = f"""{TABLES}, cells AS (
    SELECT _id, unnest({list(FEATURE_NAMES)}) AS feature, unnest([{", ".join(FEATURE_NAMES)}]::DOUBLE[]) AS value
    FROM features
), placed AS (
    SELECT *, min(value) OVER whole AS low, max(value) OVER whole - min(value) OVER whole AS span,
           rank() OVER (whole ORDER BY value) + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
    FROM cells WINDOW whole AS (PARTITION BY feature)
), binned AS (
    SELECT *, (CASE WHEN span = 0 THEN 10 ELSE least(1 + floor(10 * (value - low) / span), 10) END)::INT AS bin
    FROM placed
)"""


def _build_correlation_matrix_sql(column: str) -> str:
    return f"""{_FEATURE_VALUES_CTE}
    SELECT feature_a, feature_b, coefficient, coalesce(observations, 0) AS observations
    FROM (
        SELECT feature_a, unnest({list(FEATURE_NAMES)}) AS feature_b
        FROM unnest({list(FEATURE_NAMES)}) AS listed(feature_a)
    )
    LEFT JOIN (
        SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS observations,
               {pearson(f"a.{column}", f"b.{column}")} AS coefficient
        FROM placed AS a JOIN placed AS b USING (_id) GROUP BY a.feature, b.feature
    ) USING (feature_a, feature_b)"""


REVIEW_FEATURE_TABLE = f"{TABLES} FROM features"

PAIR_CORRELATIONS = f"""
FROM ({_build_correlation_matrix_sql("value")}) WHERE feature_a || '/' || feature_b IN (
    'price/overall_mean_product', 'brand_cat/overall_mean_product',
    'helpful_rate/overall', 'unixReviewTime/helpful_rate',
    'unixReviewTime/overall', 'sales_rank/overall', 'reviews_count_product/sales_rank', 'sales_rank/price'
)"""

PEARSON_MATRIX = (
    f"SELECT * EXCLUDE (observations) FROM ({_build_correlation_matrix_sql('value')})"
)

SPEARMAN_MATRIX = f"SELECT * EXCLUDE (observations) FROM ({_build_correlation_matrix_sql('mean_rank')})"

FEATURE_HISTOGRAMS = f"""{_FEATURE_VALUES_CTE}
SELECT feature, bin, low + (bin - 1) * span / 10 AS bin_low, low + bin * span / 10 AS bin_high, count(*) AS observations
FROM binned GROUP BY feature, bin, low, span"""

FEATURE_PAIR_DENSITY = f"""{_FEATURE_VALUES_CTE}
SELECT a.feature AS feature_a, b.feature AS feature_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS observations
FROM binned AS a JOIN binned AS b ON a._id = b._id AND a.feature < b.feature GROUP BY ALL"""

BRAND_CORRELATIONS = f"""{TABLES}
SELECT brand, count(*) AS observations, {pearson("helpful_rate", "rating")} AS rate_overall,
       {pearson("unixReviewTime", "helpful_rate")} AS time_rate, {pearson("unixReviewTime", "rating")} AS time_overall
FROM rated JOIN filled USING (asin)
WHERE {HAS_BRAND} AND rating + helpful_rate + unixReviewTime IS NOT NULL GROUP BY brand HAVING count(*) >= 30"""

BRAND_RATING_EFFECT = f"""{TABLES}
SELECT count(*) AS observations, count(DISTINCT brand) AS brands, avg(rating) AS overall_mean,
       CASE WHEN min(rating) < max(rating) THEN var_pop(brand_mean) / var_pop(rating) END AS explained_share
FROM (
    SELECT brand, rating, avg(rating) OVER (PARTITION BY brand) AS brand_mean
    FROM rated JOIN filled USING (asin) WHERE {HAS_BRAND} AND rating IS NOT NULL
)"""
