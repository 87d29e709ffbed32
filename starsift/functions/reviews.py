"""Column expressions for a single review: helpfulness votes, sentiment and content hash."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    get,
    sha2,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
)

from starsift import schemas
from starsift.functions.columns import ColumnOrName
from starsift.functions.numbers import known

NEUTRAL_RATING = 3.0


def helpful_pos(helpful: ColumnOrName = "helpful") -> Column:
    """Return the number of helpful votes, or null if it is missing from the vote array."""
    return get(helpful, 0)


def total_votes(helpful: ColumnOrName = "helpful") -> Column:
    """Return the total number of votes, or null if it is missing from the vote array."""
    return get(helpful, 1)


def helpful_rate(helpful: ColumnOrName = "helpful") -> Column:
    """Return helpful votes as a percentage of total votes, or 0 if there are no votes. The rate is not capped."""
    votes = total_votes(helpful)
    return when(votes == 0, 0.0).otherwise(
        try_divide(helpful_pos(helpful), votes) * 100
    )


def is_good(neutral: float = NEUTRAL_RATING) -> Column:
    """Return whether the rating is above neutral. NaN is excluded first because Spark orders it above every number."""
    return known("overall") > neutral


def is_bad(neutral: float = NEUTRAL_RATING) -> Column:
    """Return whether the rating is below neutral."""
    return col("overall") < neutral


def is_complaint(neutral: float = NEUTRAL_RATING) -> Column:
    """Return whether the review is negative and has at least one helpful vote."""
    return is_bad(neutral) & (helpful_pos() > 0)


def content_digest() -> Column:
    """Return the SHA-256 of all review columns except the source id, to match duplicates without shuffling text."""
    # Adding zero normalises -0.0 to 0.0: the two compare equal but serialise differently.
    content_cols = [
        (col(name) + 0.0).alias(name) if name == "overall" else name
        for name in schemas.REVIEWS.names[1:]
    ]
    return unhex(sha2(to_json(struct(*content_cols)), 256))
