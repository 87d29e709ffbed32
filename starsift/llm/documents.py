"""Helpers for building document keys and attaching results to a DataFrame while preserving its other columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    coalesce,
    col,
    flatten,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import IntegerType, LongType, StructField

from starsift.functions.columns import quoted

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
KEY_COLUMNS = ["id", "digest"]
NULL_ID_SENTINEL = 2**63 - 1

ResultColumns = Callable[[Column], dict[str, Column]]


def key_columns(
    id_column: str = "doc_id", content_column: str = "text"
) -> list[Column]:
    """Return the non-null composite key ``(id, digest)``, which distinguishes rows with null or duplicate ids."""
    identifier = coalesce(col(id_column).cast("long"), lit(NULL_ID_SENTINEL))
    return [identifier.alias("id"), xxhash64(content_column).alias("digest")]


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce("text", lit("")))


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Append underscores to ``base_name`` until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row. Spark otherwise recomputes it per array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def remove_ranges(items: Column, starts: Column, ends: Column) -> Column:
    """Remove inclusive index ranges from the array ``items``. The ranges must be disjoint and ascending."""

    def concat_remaining(array: Column) -> Column:
        prev_ends = array_prepend(ends, -1)
        next_starts = array_append(starts, size(array))
        return flatten(
            zip_with(
                prev_ends,
                next_starts,
                lambda end, start: F.slice(array, end + 2, start - end - 1),
            )
        )

    return let(items, concat_remaining)


def with_derived_columns(
    df: DataFrame, value: Column, build_columns: ResultColumns
) -> DataFrame:
    """Add the columns that ``build_columns`` derives from a single expensive expression, ``value``."""
    temp_col = get_unused_column_name(df, "value")
    return (
        df.select("*", value.alias(temp_col))
        .withColumns(build_columns(col(temp_col)))
        .drop(temp_col)
    )


def join_results(
    df: DataFrame,
    results: DataFrame,
    build_columns: ResultColumns,
    key: list[Column] | None = None,
) -> DataFrame:
    """Left join ``results`` (one row per key) and add columns built from the matching row, or from null if unmatched.

    Avoids a broadcast join: results grow with the corpus and compress well, so their stored size is misleading.
    """
    key_col = get_unused_column_name(df, "key")
    result_col = get_unused_column_name(df, "result")
    # Compute the join key up front so the text is shuffled only if it is used downstream.
    keyed = df.withColumn(key_col, struct(*(key or key_columns())))
    join_condition = [
        col(key_col)[field] == col(result_col)[field] for field in KEY_COLUMNS
    ]
    joined = keyed.join(
        results.select(struct("*").alias(result_col)).hint("merge"),
        join_condition,
        "left",
    )
    return joined.withColumns(build_columns(col(result_col))).drop(key_col, result_col)


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate documents by key and keep those whose key appears in ``keys``."""
    join_keys = [get_unused_column_name(docs, name) for name in KEY_COLUMNS]
    deduped = docs.withColumns(dict(zip(join_keys, key_columns()))).dropDuplicates(
        join_keys
    )
    return deduped.join(
        keys.select(*KEY_COLUMNS).toDF(*join_keys).hint("merge"), join_keys, "left_semi"
    ).drop(*join_keys)


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that drops rows or edits texts, and return exactly the columns of ``docs``.

    Result columns never overwrite input columns of the same name. An integer ``n_chars`` is updated for shortened text.
    """
    passthrough = struct(*map(quoted, docs.drop("text").columns))
    result = operator(
        docs.select(
            "doc_id",
            "text",
            octet_length("text").alias("before"),
            passthrough.alias("others"),
        )
    )

    def restore_column(field: StructField) -> Column:
        column = col("text") if field.name == "text" else col("others")[field.name]
        if field.name == "n_chars" and isinstance(
            field.dataType, (IntegerType, LongType)
        ):
            return when(
                octet_length("text") != col("before"), length("text")
            ).otherwise(column)
        return column

    return result.select(
        *(restore_column(field).alias(field.name) for field in docs.schema)
    )
