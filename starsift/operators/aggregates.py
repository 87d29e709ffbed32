"""Aggregations shared by the reports, dashboard and audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    isnull,
    lit,
    try_divide,
    when,
)

from starsift.functions.columns import ColumnOrName, as_column
from starsift.functions.numbers import known


def mean_ignoring_missing(value: ColumnOrName) -> Column:
    """Return the mean, ignoring null and NaN values."""
    return avg(known(value))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the mean of the non-null values, weighted by ``weight``."""
    value = as_column(value)
    weight = as_column(weight)
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def nonzero_sum(value: ColumnOrName) -> Column:
    """Return the sum, or null if there are no non-zero values."""
    value = as_column(value)
    return F.sum(when(value != 0, value))


def unique_value_or_null(value: ColumnOrName) -> Column:
    """Return the group's value if it has exactly one distinct non-null value, otherwise null."""
    return when(F.min(value) == F.max(value), F.min(value))


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row with the null count of each column. NaN and empty strings do not count as null."""
    return df.agg(*[count_if(isnull(name)).alias(name) for name in df.columns])


def summarize(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[str],
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Aggregate chart data by ``dimensions``: measure sums, unique attribute values and a ``records`` count."""
    return df.groupBy(*dimensions).agg(
        *[F.sum(name).alias(name) for name in measures],
        *[unique_value_or_null(name).alias(name) for name in attributes],
        count("*").alias("records"),
    )


def in_range(
    measure: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Return an inclusive range predicate. ``None`` means unbounded; if both bounds are ``None``, nulls also pass."""
    meets_lower_bound = lit(True) if low is None else as_column(measure) >= low
    meets_upper_bound = lit(True) if high is None else as_column(measure) <= high
    return meets_lower_bound & meets_upper_bound
