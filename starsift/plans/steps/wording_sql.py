"""DuckDB reference queries for the text processing steps."""

from starsift.plans.shared_sql import (
    TABLES,
    phrase_rows,
    ranked,
    tokenized,
    without_markup,
    without_punctuation,
    words,
)
from starsift.plans.text_mining_sql import LISTING_TOKEN_ROWS, REVIEW_TOKEN_ROWS

_TEXT = "concat_ws(' ', summary, reviewText)"


def _build_top_terms_sql(token_rows: str) -> str:
    return ranked(
        f"SELECT token, count(*) AS occurrences FROM {token_rows} GROUP BY token",
        "occurrences DESC, token",
        100,
    )


REVIEW_TEXTS = f"SELECT _id, {_TEXT} AS text FROM reviews"

TEXTS_WITHOUT_MARKUP = f"SELECT _id, {without_markup(_TEXT)} AS text FROM reviews"

TEXTS_WITHOUT_PUNCTUATION = (
    f"SELECT _id, {without_punctuation(_TEXT)} AS text FROM reviews"
)

REVIEW_WORDS = f"SELECT _id, {words(_TEXT)} AS tokens FROM reviews"

REVIEW_WORDS_WITHOUT_STOP_WORDS = (
    f"SELECT _id, tokens FROM {tokenized('reviews', 'summary, reviewText')}"
)

REVIEW_PHRASES = f"SELECT _id, pos, phrase FROM {phrase_rows('reviews')}"

LISTING_TOKENS = f"{TABLES} SELECT asin, pos, token FROM {LISTING_TOKEN_ROWS}"

TAGGED_VOCABULARY = f"{TABLES} SELECT token, count(*) AS occurrences, pos_tag FROM {REVIEW_TOKEN_ROWS} GROUP BY ALL"

LISTING_NOUNS_AND_ADJECTIVES = f"{TABLES} FROM {LISTING_TOKEN_ROWS} WHERE pos_tag IN ('NN', 'NNS', 'JJ', 'JJR', 'JJS')"

TOP_REVIEW_TERMS = TABLES + _build_top_terms_sql(REVIEW_TOKEN_ROWS)

LISTING_WORD_CLOUD = f"""{TABLES}
SELECT *, occurrences / max(occurrences) OVER () AS weight FROM ({_build_top_terms_sql(LISTING_TOKEN_ROWS)})"""
