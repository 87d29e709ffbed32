"""Holdout splits: rows excluded from training so that model accuracy can be evaluated."""

from pyspark.sql import Column
from pyspark.sql.functions import col, substring

HELD_OUT_LAST_DIGITS = ("0", "1", "2")
HELD_OUT_SENTENCE_STEP = 5


def is_held_out() -> Column:
    """Return a predicate that holds out 3/16 of a stored collection, based on the last hex digit of ``_id``."""
    return substring("_id", -1, 1).isin(*HELD_OUT_LAST_DIGITS)


def is_held_out_sentence() -> Column:
    """Return a predicate that holds out every fifth tagged sentence."""
    return col("sentence_id") % HELD_OUT_SENTENCE_STEP == 0
