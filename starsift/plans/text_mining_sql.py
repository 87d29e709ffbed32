"""Expected results of the text-mining jobs, as DuckDB SQL queries."""

from starsift.plans.shared_sql import (
    IS_COMPLAINT,
    HAS_BRAND,
    TABLES,
    phrase_rows,
    ranked,
    token_rows,
)

REVIEW_TOKEN_ROWS = token_rows(
    "rated", "summary, reviewText", "_id, asin, rating, helpful_pos"
)
LISTING_TOKEN_ROWS = token_rows("filled", "title, description", "asin")

_STORED_LISTING_TOKEN_ROWS = token_rows("products", "title, description", "asin, brand")
_NOUN_FILTER = "pos_tag IN ('NN', 'NNS', 'NNP', 'NNPS')"
_FREQUENCY_ORDER = "occurrences DESC, token"
_LOWERCASE_TOKEN = "translate(token, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded"

REVIEW_TOKENS = f"{TABLES} SELECT _id, pos, token FROM {REVIEW_TOKEN_ROWS}"

TAGGED_PRODUCT_TOKENS = f"{TABLES} FROM {LISTING_TOKEN_ROWS}"

_REVIEW_NOUNS = f"SELECT token, count(*) AS occurrences FROM {REVIEW_TOKEN_ROWS} WHERE {_NOUN_FILTER} GROUP BY token"
REVIEW_WORD_CLOUD = f"""{TABLES}
SELECT *, occurrences / max(occurrences) OVER () AS weight FROM ({ranked(_REVIEW_NOUNS, _FREQUENCY_ORDER, 100)})"""

# This query also requires a ``segments`` table with columns (asin, cluster).
_CLUSTER_NOUNS = f"""
    SELECT cluster, token, count(*) AS occurrences
    FROM {LISTING_TOKEN_ROWS} JOIN segments USING (asin) WHERE {_NOUN_FILTER} GROUP BY cluster, token"""
KEYWORDS_OF_GIVEN_SEGMENTS = f"""{TABLES}
SELECT *, occurrences / max(occurrences) OVER (PARTITION BY cluster) AS weight
FROM ({ranked(_CLUSTER_NOUNS, _FREQUENCY_ORDER, 100, per="cluster")})"""

BRAND_KEYWORDS = TABLES + ranked(
    f"""SELECT brand, token, count(*) AS occurrences
        FROM {_STORED_LISTING_TOKEN_ROWS} WHERE {HAS_BRAND} AND {_NOUN_FILTER} GROUP BY brand, token""",
    _FREQUENCY_ORDER,
    10,
    per="brand",
)

PRODUCT_FEATURE_TERMS = TABLES + ranked(
    f"""SELECT asin, token, count(*) AS occurrences, sum(reviews_count_product)::BIGINT AS weighted_occurrences
        FROM {LISTING_TOKEN_ROWS} JOIN chosen USING (asin)
        WHERE pos_tag IN ('NN', 'NNS', 'JJ', 'JJR', 'JJS') GROUP BY asin, token""",
    _FREQUENCY_ORDER,
    100,
)

ADVERTISED_FEATURE_RATINGS = f"""{TABLES}
SELECT asin, folded AS feature, count(said) AS mentions, count(said) FILTER (rating > 3) AS good_mentions,
       count(said) FILTER (rating < 3) AS bad_mentions, avg(rating) FILTER (said) AS mention_mean,
       avg(rating) FILTER (said IS NULL) AS other_mean
FROM (SELECT DISTINCT asin, {_LOWERCASE_TOKEN} FROM {LISTING_TOKEN_ROWS} WHERE pos_tag IN ('NN', 'NNS', 'JJ', 'JJR', 'JJS'))
JOIN (SELECT _id, asin, rating FROM rated WHERE rating IS NOT NULL) USING (asin)
LEFT JOIN (SELECT DISTINCT _id, {_LOWERCASE_TOKEN}, true AS said FROM {REVIEW_TOKEN_ROWS}) USING (_id, folded)
GROUP BY asin, folded HAVING mentions > 0"""

POLARITY_TERM_CONTRAST = f"""{TABLES}
SELECT *, ((bad_reviews + 1) / (SELECT count(*) + 2 FROM rated WHERE rating < 3))
          / ((good_reviews + 1) / (SELECT count(*) + 2 FROM rated WHERE rating > 3)) AS bad_lift
FROM (
    SELECT token, count(DISTINCT _id) FILTER (rating > 3) AS good_reviews,
           count(DISTINCT _id) FILTER (rating < 3) AS bad_reviews
    FROM {REVIEW_TOKEN_ROWS} GROUP BY token
) WHERE good_reviews + bad_reviews >= 10"""

HELPFUL_NEGATIVE_REVIEWS = f"""{TABLES}
SELECT _id, asin, reviewerID, overall, helpful_pos, summary, reviewText
FROM rated SEMI JOIN chosen USING (asin) WHERE {IS_COMPLAINT}"""


def _build_complaint_phrases_sql(products_table: str) -> str:
    phrases = phrase_rows(
        f"rated SEMI JOIN {products_table} USING (asin) WHERE {IS_COMPLAINT}"
    )
    return f"SELECT asin, phrase, count(*) AS occurrences FROM {phrases} GROUP BY asin, phrase"


PRODUCT_COMPLAINT_PHRASES = TABLES + _build_complaint_phrases_sql("chosen")

COMPLAINT_PHRASES_BY_PRODUCT = TABLES + ranked(
    _build_complaint_phrases_sql("meta"), "occurrences DESC, phrase", 10, per="asin"
)

EXACT_COMPLAINT_PHRASE_COUNTS = f"""{TABLES}
SELECT phrase, count(*) AS occurrences FROM {phrase_rows(f"rated WHERE {IS_COMPLAINT}")} GROUP BY phrase"""

REVIEW_FIVE_GRAM_COUNTS = f"""
SELECT phrase, count(*) AS occurrences, count(DISTINCT asin) AS products
FROM {phrase_rows("reviews")} GROUP BY phrase HAVING count(*) >= 2"""

MISSING_FEATURE_TERMS = TABLES + ranked(
    f"""SELECT asin, token, count(DISTINCT _id) AS complaints
        FROM (SELECT *, {_LOWERCASE_TOKEN} FROM {REVIEW_TOKEN_ROWS} WHERE {IS_COMPLAINT} AND pos_tag IN ('NN', 'NNS'))
        SEMI JOIN meta USING (asin)
        ANTI JOIN (SELECT asin, {_LOWERCASE_TOKEN} FROM {_STORED_LISTING_TOKEN_ROWS}) USING (asin, folded)
        GROUP BY asin, token""",
    "complaints DESC, token",
    10,
    per="asin",
)

_WORD_PAIRS = f"""
    SELECT token || ' ' || following AS phrase, count(*) AS a, sum(count(*)) OVER (PARTITION BY token) - a AS b,
           sum(count(*)) OVER (PARTITION BY following) - a AS c, sum(count(*)) OVER () AS n
    FROM (SELECT token, lead(token) OVER (PARTITION BY _id ORDER BY pos) AS following FROM {REVIEW_TOKEN_ROWS})
    WHERE following IS NOT NULL GROUP BY token, following"""
REVIEW_COLLOCATIONS = TABLES + ranked(
    f"""SELECT phrase, a AS occurrences, 2 * sum(observed * ln(observed * n / margins)) AS score
        FROM (
            SELECT *, unnest([a, b, c, d]) AS observed,
                   unnest([(a + b) * (a + c), (a + b) * (b + d), (c + d) * (a + c), (c + d) * (b + d)]) AS margins
            FROM (SELECT *, n - a - b - c AS d FROM ({_WORD_PAIRS})) WHERE a * d > b * c
        ) WHERE observed > 0 GROUP BY phrase, a""",
    "round(score, 6) DESC, phrase",
    100,
)
