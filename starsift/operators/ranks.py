"""Exact and quantile-based rank transforms. Tied values share their mean rank."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from starsift.operators.distributions import sketch_quantiles, stack_values
from starsift.operators.joins import lookup_join
from starsift.operators.ranking import running_count
from starsift.scratch import materialize_split

QUANTILE_STEPS = 1_000


@dataclass(frozen=True)
class MeanRanks:
    """Materialized lookup tables, one per column, mapping each distinct value to its mean rank."""

    tables: dict[str, DataFrame]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> MeanRanks:
        """Build the rank tables for all ``columns`` in one pass. The columns must have no missing values."""
        ranks = _mean_ranks(stack_values(df, columns), lit(1)).withColumnRenamed(
            "value", "_value"
        )
        return cls(
            dict(
                zip(columns, materialize_split(ranks, "column", len(columns), "ranks"))
            )
        )

    def apply(
        self, df: DataFrame, columns: Sequence[str], row_key: Sequence[str]
    ) -> DataFrame:
        """Replace ``columns`` with their ranks, dropping rows with a value not seen by :meth:`fit`.

        ``row_key`` is used to salt frequent values when a rank table is too large to broadcast.
        """
        ranked = df
        for name in columns:
            value = col(name).cast("double")
            keyed = ranked.withColumn("_value", value)
            counts = df.groupBy(value).count()
            joined = lookup_join(
                keyed, self.tables[name], "_value", row_key, counts=counts
            )
            ranked = joined.withColumn(name, col("_rank")).select(*df.columns)
        return ranked


def weighted_ranks(
    df: DataFrame, columns: Sequence[str], key: str, weight: str
) -> DataFrame:
    """Return ``(key, weight, *columns)`` with values replaced by mean ranks, counting each row ``weight`` times.

    ``df`` must be materialized and ``key`` must be unique. A single join looks up the ranks of all columns. This suits
    columns whose cardinality is too high to broadcast, where :class:`MeanRanks` would shuffle the rows once per column.
    """
    stacked = stack_values(df, columns, [key, weight])
    join_key = struct("column", "value").alias("_cell")
    ranks = _mean_ranks(stacked, col(weight)).select(join_key, "_rank")
    joined = lookup_join(
        stacked.select(key, weight, "column", join_key), ranks, "_cell", [key]
    )
    rank_exprs = (
        when(col("column") == col_index, col("_rank"))
        for col_index in range(len(columns))
    )
    return joined.groupBy(key, weight).agg(
        *[F.max(rank).alias(name) for rank, name in zip(rank_exprs, columns)]
    )


def _mean_ranks(stacked: DataFrame, weight: Column) -> DataFrame:
    """Return ``(column, value, _rank)`` for stacked values. Only distinct values are sorted, which avoids skew."""
    counts = stacked.groupBy("column", "value").agg(F.sum(weight).alias("_rows"))
    cumulative_counts = running_count(counts, ["column", "value"], "_rows", "_through")
    # The running count does not reset between columns, so subtract the earlier ones. All have the same row count.
    rows_per_column = (
        cumulative_counts.filter(col("column") == 0).agg(F.sum("_rows")).scalar()
    )
    rank = col("_through") - col("column") * rows_per_column - (col("_rows") - 1) / 2
    return cumulative_counts.select("column", "value", rank.alias("_rank"))


def approximate_ranks(
    df: DataFrame, columns: Sequence[str], num_quantiles: int = QUANTILE_STEPS
) -> DataFrame:
    """Convert non-null columns to ranks in [0, 1], accurate to about ``1 / num_quantiles``, without a sort or join.

    A value's rank is its mean position among ``num_quantiles`` evenly spaced quantiles. A frequent value spans many
    quantiles, so ties are handled as in an exact ranking.
    """
    quantiles = sketch_quantiles(
        df, columns, [(i + 0.5) / num_quantiles for i in range(num_quantiles)]
    )

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = {}
            for name, cut_points in quantiles.items():
                left, right = (
                    np.searchsorted(cut_points, batch[name].to_numpy(), side)
                    for side in ("left", "right")
                )
                ranks[name] = (left + right) / (2 * num_quantiles)
            yield pa.record_batch(ranks).select(batch.schema.names)

    numeric_df = df.select(*[col(name).cast("double") for name in columns])
    return numeric_df.mapInArrow(rank_batches, numeric_df.schema)
