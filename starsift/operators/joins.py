"""Many-to-one joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    sequence,
    try_divide,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from starsift.functions.columns import quoted
from starsift.scratch import materialize
from starsift.session import get_shuffle_partitions

JoinWith = Callable[[DataFrame], DataFrame]

SALT = "_salt"

# Hot keys are split into salt buckets of at most a quarter of an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 4
MIN_REPARTITION_ROWS = 64

# A distinct key takes at least one byte on disk. Decoded, its row takes about this many bytes per key or numeric field.
DECODED_KEY_BYTES, DECODED_FIELD_BYTES = 32, 8


def estimate_fits_broadcast(df: DataFrame, expansion: int = 1) -> bool:
    """Whether Spark's size statistic, mostly compressed bytes, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) * expansion <= _broadcast_limit(df)


def fits_broadcast(df: DataFrame, key: str | None = None) -> bool:
    """Whether the decoded rows of ``df`` are within ``spark.sql.autoBroadcastJoinThreshold``.

    Text can compress without limit, so a table that looks small is measured. That is skipped only if it has nothing
    but numbers beside its unique ``key``, and would fit however well they compress.
    """
    if not estimate_fits_broadcast(df):
        return False
    sizes = {
        field.name: _variable_bytes(col(quoted(field.name)), field.dataType)
        for field in df.schema
    }
    sizes = {name: size for name, size in sizes.items() if size is not None}
    fixed_bytes = DECODED_FIELD_BYTES * len(df.columns)
    if (
        key
        and sizes.keys() <= {key}
        and estimate_fits_broadcast(df, fixed_bytes + DECODED_KEY_BYTES * len(sizes))
    ):
        return True
    ((decoded_bytes,),) = (
        df.coalesce(1).agg(F.sum(sum(sizes.values(), lit(fixed_bytes)))).collect()
    )
    return (decoded_bytes or 0) <= _broadcast_limit(df)


def _broadcast_limit(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _variable_bytes(value: Column, data_type: DataType) -> Column | None:
    """Estimate a value's variable-length bytes, or return None if fixed-width. Nested types are measured as strings."""
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        text = value.cast("string")
        return coalesce(
            octet_length(text) + DECODED_FIELD_BYTES * regexp_count(text, lit(",")),
            lit(0),
        )
    return (
        coalesce(octet_length(value), lit(0))
        if isinstance(data_type, (StringType, BinaryType))
        else None
    )


@dataclass(frozen=True)
class HotKeys:
    """The keys that are too frequent for one task, and the number of salt buckets for each."""

    key: str
    pieces: DataFrame

    @classmethod
    def from_counts(
        cls, counts: DataFrame, key: str, min_bucket_rows: int = 1
    ) -> HotKeys:
        """Find the hot keys in a two-column table of keys and row counts.

        A key is hot if it has more than ``1 / total_buckets`` of all rows. There are fewer than ``total_buckets``
        such keys at any data size, so they are safe to broadcast. The target bucket size is at least
        ``min_bucket_rows``.
        """
        total_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
            counts.sparkSession
        )
        counts = counts.toDF("_hot_key", "_rows")
        row_fraction = try_divide("_rows", counts.agg(F.sum("_rows")).scalar())
        num_buckets = ceil(
            least(row_fraction * total_buckets, col("_rows") / min_bucket_rows)
        )
        bucket_counts = counts.select(
            "_hot_key", num_buckets.cast("int").alias("_pieces")
        )
        return cls(
            key, materialize(bucket_counts.filter(col("_pieces") > 1), "hot-keys")
        )

    @classmethod
    def measure(cls, rows: DataFrame, key: str) -> HotKeys:
        """Find the hot keys by counting rows per key."""
        return cls.from_counts(rows.groupBy(key).count(), key)

    def scatter(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Assign each row to a salt bucket of its key. The salt is a hash, so task retries are deterministic."""
        salt = pmod(F.hash(*spread_by), coalesce("_pieces", lit(1)))
        return self._with_pieces(rows).select(*rows.columns, salt.alias(SALT))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        salt = explode(sequence(lit(0), coalesce("_pieces", lit(1)) - 1))
        return self._with_pieces(lookup_df).select(*lookup_df.columns, salt.alias(SALT))

    def join(
        self,
        salted_df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        merge: bool = False,
    ) -> DataFrame:
        """Join the output of :meth:`scatter` to a table with one row per key. ``merge`` forces a sort-merge join."""
        replicated_df = self.replicate(lookup_df)
        return salted_df.join(
            replicated_df.hint("merge") if merge else replicated_df,
            [self.key, SALT],
            how,
        ).drop(SALT)

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        return df.join(
            broadcast(self.pieces), col(self.key).eqNullSafe(col("_hot_key")), "left"
        )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must have at most one row per join key.

    The lookup table is broadcast if it is small enough. Otherwise a shuffle join is used, with hot keys salted by
    ``spread_by``, columns that distinguish rows with the same key. Spark's built-in skew handling is not enough here:
    it does not apply when the lookup table comes directly from an aggregate. Hot keys are found by counting ``rows``,
    unless ``counts`` provides a cheaper source of row counts per key.
    """
    if fits_broadcast(lookup_df, key):
        return rows.join(broadcast(lookup_df), key, how)
    hot_keys = (
        HotKeys.measure(rows, key)
        if counts is None
        else HotKeys.from_counts(counts, key)
    )
    return hot_keys.join(
        hot_keys.scatter(rows, spread_by),
        lookup_df,
        how,
        merge=estimate_fits_broadcast(lookup_df),
    )


def repartition_by_key(
    rows: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Repartition materialized ``rows`` by ``key``, salting hot keys across several partitions."""
    hot_keys = HotKeys.from_counts(rows.groupBy(key).count(), key, MIN_REPARTITION_ROWS)
    return hot_keys.scatter(rows, spread_by).repartition(key, SALT).drop(SALT)


@contextmanager
def partitioned_once(rows: DataFrame, *key: str) -> Iterator[DataFrame]:
    """Pre-partition materialized ``rows`` for a job that joins them on ``key`` in every iteration.

    A large input is partitioned, sorted and cached, so each iteration shuffles only the other side of the join. Lost
    cached partitions are recomputed from the materialized data. A small input is cheaper to re-read and is left as is.
    """
    if estimate_fits_broadcast(rows):
        yield rows
        return
    cached_df = rows.repartition(*key).sortWithinPartitions(*key).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str, spread_by: Sequence[str]
) -> Iterator[JoinWith]:
    """Yield a function that joins materialized ``rows`` to a lookup table; :func:`lookup_join` for iterative jobs."""
    if estimate_fits_broadcast(rows):
        yield lambda lookup_df: rows.join(lookup_df, key)
        return
    hot_keys = HotKeys.measure(rows, key)
    with partitioned_once(hot_keys.scatter(rows, spread_by), key, SALT) as salted_df:
        yield lambda lookup_df: hot_keys.join(salted_df, lookup_df)
