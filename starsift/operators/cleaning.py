"""Deduplication and missing value handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    create_map,
    expr,
    lit,
    map_filter,
    nullif,
    when,
)
from pyspark.sql.types import IntegralType, MapType, StructType

from starsift.functions.columns import quoted
from starsift.functions.numbers import known


def latest_per_key(df: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest ``version`` for each key. Versions must be non-null; ties break arbitrarily.

    Partial aggregation reduces a hot key to one row per task before the shuffle. Each column is aggregated
    separately, so columns that the caller never uses are pruned from the scan.
    """
    value_cols = [quoted(name) for name in df.columns if name not in key]
    latest_values = [
        expr(f"max_by({column}, {quoted(version)}) AS {column}")
        for column in value_cols
    ]
    return df.groupBy(*key).agg(*latest_values).select(*df.columns)


def struct_to_map(df: DataFrame, column: str, map_type: MapType) -> DataFrame:
    """Convert a struct with one field per key, as produced by schema inference, to a map. Maps are left unchanged."""
    data_type = df.schema[column].dataType
    if not isinstance(data_type, StructType):
        return df
    entries = [
        part
        for name in data_type.names
        for part in (lit(name), col(column)[name].cast(map_type.valueType))
    ]
    non_null_entries = map_filter(
        create_map(*entries).cast(map_type), lambda _, value: value.isNotNull()
    )
    return df.withColumn(column, when(col(column).isNotNull(), non_null_entries))


def blank_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return df.withColumns({name: nullif(col(name), lit("")) for name in columns})


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace nulls and empty strings with each column's default."""
    filled = {name: coalesce(name, lit(default)) for name, default in defaults.items()}
    return blank_to_null(df, defaults).withColumns(filled)


def fill_with_mean(
    df: DataFrame, columns: Iterable[str], totals: DataFrame | None = None
) -> DataFrame:
    """Impute null and NaN values with the column mean; a column with only missing values stays null.

    For integer columns the mean is truncated towards zero. Each mean is a scalar subquery, so it is evaluated lazily
    and skipped for columns that are dropped later. If ``totals`` is given (a materialized table of
    :func:`mean_totals`, per group or overall), the means are computed from it without scanning ``df``.
    """
    filled = {}
    for name in columns:
        total = F.sum(f"{name}_sum")
        count = nullif(F.sum(f"{name}_count"), lit(0))
        mean = (
            call_function("div", total, count)
            if _is_integral(df, name)
            else total / count
        )
        source = df.agg(*mean_totals(df, [name])) if totals is None else totals
        filled[name] = coalesce(
            col(name) if _is_integral(df, name) else known(name),
            source.agg(mean).scalar(),
        )
    return df.withColumns(filled)


def mean_totals(df: DataFrame, columns: Iterable[str]) -> list[Column]:
    """Return aggregate expressions for the sum and count of each column's non-missing values."""
    totals = []
    for name in columns:
        # Decimal sums are exact; floating-point error could leave an integer mean slightly low, so it truncates down.
        value = (
            col(name).cast("decimal(28,0)") if _is_integral(df, name) else known(name)
        )
        totals += [
            F.sum(value).alias(f"{name}_sum"),
            F.count(value).alias(f"{name}_count"),
        ]
    return totals


def _is_integral(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, IntegralType)
