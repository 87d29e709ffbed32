"""NaN handling, comparison and rounding for floating-point metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    nanvl,
    rint,
    when,
)

from starsift.functions.columns import ColumnOrName, as_column

SORT_KEY_DECIMALS = 6


def known(value: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregates ignore it and comparisons never match it."""
    return nanvl(value, lit(None).cast("double"))


def rounded_sort_key(value: ColumnOrName) -> Column:
    """Round a mean for sorting, so that floating-point error from summation order does not affect rankings."""
    return F.round(value, SORT_KEY_DECIMALS)


def format_2dp(value: ColumnOrName) -> Column:
    """Format with exactly two decimals, rounding the exact binary value half to even: 2.675 gives ``2.67``."""
    value = as_column(value)
    # The formatter uses a double's shortest round-trip digits, which from 2^45 upward may omit the second decimal.
    high, low = (
        part.try_cast("bigint").cast("decimal(20,0)")
        for part in (value / 2.0**32, value % 2.0**32)
    )
    large_value_str = concat(
        (high * 2**32 + low).cast("string"), _format_number(F.abs(value) % 1, "#.00")
    )
    return coalesce(
        when(F.abs(value) >= 2.0**45, large_value_str), _format_number(value, "0.00")
    )


def round_2dp(value: ColumnOrName) -> Column:
    """Round to two decimals, matching :func:`format_2dp` but returning a double.

    Formatting is slow and ``bround`` rounds the decimal representation, so this uses plain arithmetic and falls back
    to string formatting only for values that are very large or close to a rounding midpoint.
    """
    cents = as_column(value) * 100
    use_fast_path = (F.abs(cents - rint(cents)) < 0.499) & (F.abs(cents) < 1e9)
    return when(use_fast_path, rint(cents) / 100).otherwise(
        format_2dp(value).try_cast("double")
    )


def _format_number(value: Column, pattern: str) -> Column:
    return call_function("format_number", value, lit(pattern))
