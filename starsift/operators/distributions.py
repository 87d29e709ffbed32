"""Histograms, joint densities and quantiles of numeric columns without missing values.

The binning functions take a precomputed min and max for each column, so they scan their input only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    get,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    try_divide,
)

from starsift.frames import create_literal_df
from starsift.functions.columns import array_literal

# A KLL sketch of this size takes about 400 kB and has a rank error within 0.02% at 99% confidence.
SKETCH_SIZE = 16_384
SKETCH_SHARDS = 512

Ranges = Mapping[str, tuple[float | None, float | None]]


def stack_values(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``(column, value, *keep_cols)`` rows, where ``column`` is the index in ``columns``."""
    values = array(*[col(name).cast("double") for name in columns])
    return df.select(posexplode(values).alias("column", "value"), *keep_cols)


@dataclass(frozen=True)
class _ColumnBounds:
    """The min and max of each column, as array literals."""

    lows: Column
    highs: Column

    @classmethod
    def of(cls, ranges: Ranges, columns: Sequence[str]) -> _ColumnBounds:
        return cls(
            *(
                array_literal([ranges[name][bound] for name in columns], "double")
                for bound in (0, 1)
            )
        )

    def low(self, col_index: Column | int) -> Column:
        return get(self.lows, col_index)

    def span(self, col_index: Column | int) -> Column:
        return get(self.highs, col_index) - self.low(col_index)

    def bin_of(self, value: Column, col_index: Column | int, bins: int) -> Column:
        # A constant column divides by zero and yields null. ``least`` skips nulls, so it lands in the last bin.
        bin_index = floor(
            try_divide(bins * (value - self.low(col_index)), self.span(col_index))
        )
        return least(bin_index + 1, lit(bins)).cast("int")


def histograms(df: DataFrame, ranges: Ranges, bins: int = 10) -> DataFrame:
    """Count rows per column and non-empty bin, using ``bins`` equal-width bins between each column's min and max."""
    columns = list(ranges)
    bounds = _ColumnBounds.of(ranges, columns)
    col_index = col("column")
    binned = stack_values(df, columns).groupBy(
        "column", bounds.bin_of(col("value"), col_index, bins).alias("bin")
    )
    return binned.agg(count("*").alias("observations")).select(
        get(array_literal(columns, "string"), col_index).alias("feature"),
        "bin",
        (
            bounds.low(col_index) + (col("bin") - 1) * bounds.span(col_index) / bins
        ).alias("bin_low"),
        (bounds.low(col_index) + col("bin") * bounds.span(col_index) / bins).alias(
            "bin_high"
        ),
        "observations",
    )


def pair_density(df: DataFrame, ranges: Ranges, bins: int = 10) -> DataFrame:
    """Compute a 2D histogram for each pair of columns, using the bins of :func:`histograms` and omitting empty cells.

    Rows are pre-aggregated by their bins across all columns, so only the non-empty grid cells are exploded into
    pairs, rather than every input row.
    """
    columns = sorted(ranges)
    bounds = _ColumnBounds.of(ranges, columns)
    binned = df.groupBy(
        *[
            bounds.bin_of(col(name), index, bins).alias(name)
            for index, name in enumerate(columns)
        ]
    )
    cell_counts = binned.agg(count("*").alias("_rows")).select(
        array(*columns).alias("_cell"), "_rows"
    )
    pairs = [
        {"feature_a": columns[a], "feature_b": columns[b], "a": a, "b": b}
        for a, b in combinations(range(len(columns)), 2)
    ]
    exploded = cell_counts.select(
        "*",
        inline(
            array_literal(
                pairs, "struct<feature_a:string,feature_b:string,a:int,b:int>"
            )
        ),
    )
    return exploded.groupBy(
        "feature_a",
        "feature_b",
        get("_cell", "a").alias("bin_a"),
        get("_cell", "b").alias("bin_b"),
    ).agg(F.sum("_rows").alias("observations"))


def sketch_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Estimate each column's quantiles at ``probabilities`` in [0, 1]; return an empty dict if there are no rows.

    Estimates are values observed in the column. Each task builds one KLL sketch per column. The sketches are merged
    per shard first, so that no single task receives all of them.
    """
    shard = pmod(spark_partition_id(), lit(SKETCH_SHARDS)).alias("shard")
    sketch = kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")
    shard_sketches = (
        stack_values(df, columns)
        .select("*", shard)
        .groupBy("column", "shard")
        .agg(sketch)
    )
    quantiles = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch", SKETCH_SIZE),
        array_literal(probabilities, "double"),
    )
    return {
        columns[index]: values
        for index, values in shard_sketches.groupBy("column").agg(quantiles).collect()
    }


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return ``(feature, percentile, estimate)`` per column and percentile; estimates are null for empty input."""
    quantiles = sketch_quantiles(
        df, columns, [percentile / 100 for percentile in percentiles]
    )
    rows = [
        (name, *estimate)
        for name in columns
        for estimate in zip_longest(percentiles, quantiles.get(name, ()))
    ]
    return create_literal_df(
        df.sparkSession, rows, "feature string, percentile int, estimate double"
    )
