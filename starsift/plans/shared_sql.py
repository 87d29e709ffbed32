"""Building blocks of the DuckDB statements that the jobs are tested against.

The statements follow the definitions row by row and share none of the jobs' shortcuts. DuckDB lists start at 1.
"""

HELPFUL_RATE = (
    "CASE WHEN helpful[2] = 0 THEN 0.0 ELSE helpful[1]::DOUBLE / helpful[2] * 100 END"
)
SALES_RANK = "salesRank['Sports &amp; Outdoors']"
HAS_BRAND = "brand NOT IN ('', 'No Brand')"
IS_COMPLAINT = "helpful_pos > 0 AND rating < 3"
HAS_VALID_TIMESTAMP = "unixReviewTime BETWEEN 0 AND 253402300799"
REVIEW_DATE = "(DATE '1970-01-01' + (unixReviewTime // 86400)::INT)"

FEATURE_NAMES = (
    "overall",
    "unixReviewTime",
    "helpful_rate",
    "helpful_pos",
    "price",
    "sales_rank",
    "brand_cat",
    "reviews_count_product",
    "overall_mean_product",
)

# Common table expressions; DuckDB evaluates only those that a statement uses.
TABLES = f"""
WITH RECURSIVE rated AS (
    SELECT *, {HELPFUL_RATE} AS helpful_rate, helpful[1] AS helpful_pos, CASE WHEN NOT isnan(overall) THEN overall END AS rating
    FROM reviews
), products AS (
    SELECT *, {SALES_RANK} AS sales_rank, CASE WHEN NOT isnan(price) THEN price END AS known_price
    FROM meta WHERE asin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY _id DESC) = 1
), filled AS (
    SELECT asin,
           coalesce(nullif(title, ''), 'No Title') AS title,
           coalesce(nullif(brand, ''), 'No Brand') AS brand,
           coalesce(nullif(description, ''), 'No Description') AS description,
           coalesce(known_price, (SELECT avg(known_price) FROM products)) AS price,
           coalesce(sales_rank, (SELECT trunc(avg(sales_rank))::BIGINT FROM products)) AS sales_rank
    FROM products
), codes AS (
    SELECT brand, count(*) AS products, row_number() OVER (ORDER BY min(asin)) AS brand_cat FROM filled GROUP BY brand
), per_product AS (
    SELECT asin, count(*) AS reviews_count_product, avg(rating) AS overall_mean_product,
           count(*) FILTER (rating > 3) AS good_reviews, count(*) FILTER (rating < 3) AS bad_reviews
    FROM rated GROUP BY asin
), chosen AS (
    SELECT asin, coalesce(reviews_count_product, 0) AS reviews_count_product
    FROM products LEFT JOIN per_product USING (asin) ORDER BY 2 DESC, asin LIMIT 1
), features AS (
    SELECT _id, {", ".join(FEATURE_NAMES)}
    FROM rated JOIN filled USING (asin) JOIN codes USING (brand) JOIN per_product USING (asin)
    WHERE {" AND ".join(f"NOT isnan({name}::DOUBLE)" for name in FEATURE_NAMES)}
)"""


def ranked(rows: str, order: str, n: int, per: str | None = None) -> str:
    """A statement for the first ``n`` of ``rows``, overall or ``per`` group, with their ``place``."""
    partition = f"PARTITION BY {per}" if per else ""
    place = f"row_number() OVER ({partition} ORDER BY {order})"
    return f"SELECT ({place})::INT AS place, * FROM ({rows}) QUALIFY place <= {n}"


def two_decimals(value: str) -> str:
    """An expression for a number as text with two decimals."""
    return f"printf('%.2f', {value})"


def pearson(x: str, y: str) -> str:
    """An aggregate for the correlation, null where either side is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def without_markup(text: str) -> str:
    """An expression for a text without its tags."""
    return f"regexp_replace({text}, '<[^<]+?>', '', 'g')"


def without_punctuation(text: str) -> str:
    """An expression for a text without tags and ASCII punctuation."""
    return f"regexp_replace({without_markup(text)}, '[[:punct:]]', '', 'g')"


def words(text: str) -> str:
    """An expression for the list of a text's words."""
    return rf"regexp_extract_all({without_punctuation(text)}, '[^\pZ\x09-\x0d\x1c-\x1f\x85]+')"


def tokenized(rows: str, fields: str) -> str:
    """A subquery for ``rows`` with the ``tokens`` of their text ``fields``."""
    text = words(f"concat_ws(' ', {fields})")
    return f"""(
        SELECT *, list_filter({text}, lambda word: NOT list_contains(stopped, word)) AS tokens
        FROM (
            SELECT *, (SELECT list_concat(list(word), ['No', 'Brand', 'Description']) FROM stop_words) AS stopped
            FROM {rows}
        )
    )"""


def token_rows(rows: str, fields: str, keep: str) -> str:
    """A subquery for ``(keep, pos, token, pos_tag)``."""
    return f"""(
        SELECT {keep}, pos, token, coalesce(pos_tag, CASE
            WHEN regexp_matches(token, '^[0-9]') THEN 'CD' WHEN regexp_matches(token, '^[A-Z]') THEN 'NNP' ELSE 'NN'
        END) AS pos_tag
        FROM (
            SELECT {keep}, unnest(range(len(tokens)))::INT AS pos, unnest(tokens) AS token
            FROM {tokenized(rows, fields)}
        ) LEFT JOIN tag_lexicon USING (token)
    )"""


def phrase_rows(rows: str) -> str:
    """A subquery for ``(_id, asin, pos, phrase)``, the five-word phrases of reviews."""
    return f"""(
        SELECT _id, asin, pos, string_agg(token, ' ') OVER run AS phrase
        FROM {token_rows(rows, "summary, reviewText", "_id, asin")}
        WINDOW run AS (PARTITION BY _id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY count(*) OVER run = 5
    )"""
