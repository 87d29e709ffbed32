"""Top-k selection, global row numbering and running totals.

Every ``order_by`` must break all ties, so that row numbers are deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from starsift.functions.columns import ColumnOrName, array_literal
from starsift.scratch import materialize

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
GROUP_SHARDS = 256

# ``monotonically_increasing_id`` stores a row's index within its partition in the lower 33 bits.
_INDEX_MASK = (1 << 33) - 1


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``place``. Each task emits only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``place``.

    For a small ``n``, Spark limits each task to ``n`` rows per group before the shuffle. Above that threshold, groups
    are sharded and limited per shard first. Either way, no single task receives all the rows of a large group.
    """

    def take_top_n(input_df: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("place", row_number).filter(col("place") <= n)

    if n > int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        df = take_top_n(df, *group_cols, pmod(xxhash64(*df.columns), lit(GROUP_SHARDS)))
    other_cols = [name for name in df.columns if name not in (*group_cols, "place")]
    return take_top_n(df, *group_cols).select(*group_cols, "place", *other_cols)


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "place"
) -> DataFrame:
    """Add a 1-based global row number without moving all rows to one partition, as a global window would.

    The rows are range-partitioned and sorted. A row's number is its position within its partition plus the row count
    of all preceding partitions.
    """
    indexed = _sorted_ranges(df, order_by)
    return indexed.select(
        *df.columns,
        (_partition_offset(indexed, lit(1)) + col("_index") + 1).alias(output_col),
    )


def running_count(
    df: DataFrame, order_by: Sequence[ColumnOrName], count_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer column ``count_col``, computed over range partitions."""
    indexed = _sorted_ranges(df, order_by)
    window = (
        Window.partitionBy("_range")
        .orderBy("_index")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = _partition_offset(indexed, col(count_col)) + F.sum(count_col).over(
        window
    )
    return indexed.select(*df.columns, running_total.alias(output_col))


def _sorted_ranges(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    # Range boundaries are sampled, so materialize the result: both downstream reads must see the same partitions.
    index_cols = {
        "_range": spark_partition_id(),
        "_index": monotonically_increasing_id().bitwiseAND(_INDEX_MASK),
    }
    return materialize(df.orderBy(*order_by).withColumns(index_cols), "sorted")


def _partition_offset(indexed: DataFrame, weight: Column) -> Column:
    """Return the total weight of all preceding range partitions. Each is one file and adds one collected total."""
    if len(indexed.inputFiles()) == 1:
        return lit(0)
    totals = dict(indexed.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return get(array_literal(list(offsets), "bigint"), col("_range"))
