"""Size-balanced sharding by histogram sort (Solomonik and Kalé, "Highly scalable parallel sorting", 2010).

Each iteration counts the exact bytes between candidate boundaries (probes), and adds finer probes wherever a boundary
is still too far from its target. Iterations scan only keys and sizes. The documents are shuffled once, at the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    get,
    lit,
    octet_length,
    when,
    xxhash64,
)

from starsift.functions.columns import array_literal
from starsift.llm.documents import get_unused_column_name
from starsift.scratch import materialize
from starsift.session import get_shuffle_partitions

ROW_OVERHEAD = 16
PROBES_PER_RANGE = 16

# The sort key is a text hash followed by this many bits of the ID hash, so duplicate texts sort together.
ID_BITS = 32
ID_MASK = (1 << ID_BITS) - 1


class KeyRange(NamedTuple):
    """Statistics for the rows between two probes: min and max key, row count, total size and max row size."""

    low: int
    high: int
    rows: int
    size: int
    largest: int

    def is_one_group(self) -> bool:
        return self.low >> ID_BITS == self.high >> ID_BITS

    def probes(self) -> set[int]:
        """Return evenly spaced split points, aligned to text hash boundaries if the range spans several hashes."""
        shift = 0 if self.is_one_group() else ID_BITS
        low, high = self.low >> shift, self.high >> shift
        return {
            (high - (high - low) * step // PROBES_PER_RANGE) << shift
            for step in range(PROBES_PER_RANGE)
        }


def shard_documents(
    docs: DataFrame, num_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard``, and ``slot``, a contiguous zero-based index in that shard.

    The size is the UTF-8 byte length of the text plus 16; null text is treated as empty. Each shard boundary deviates
    from its ideal offset by at most ``tolerance`` times the mean shard size, or half the largest document if greater.
    Documents are ordered by hash. Duplicate texts share a shard, unless their combined size exceeds the largest
    document and a boundary must fall among them. Rows with the same ID and text always share a shard and get
    consecutive slots. Shards may be empty if there are too few documents or one is larger than a shard.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError(
            "There must be at least one shard, and the tolerance cannot be negative."
        )
    text = coalesce("text", lit(""))
    size = octet_length(text).cast("long") + ROW_OVERHEAD
    key = (
        xxhash64(text)
        .bitwiseAND(~ID_MASK)
        .bitwiseOR(xxhash64("doc_id").bitwiseAND(ID_MASK))
    )
    ranges = _refine_key_ranges(
        materialize(docs.select(key.alias("key"), size.alias("size")), "shard-keys"),
        num_shards,
        tolerance,
    )

    shard_ids = []
    slot_offsets = []
    rows_per_shard = Counter()
    total_bytes = sum(key_range.size for key_range in ranges)
    for key_range, byte_offset in _with_byte_offsets(ranges):
        shard = (2 * byte_offset + key_range.size) * num_shards // (2 * total_bytes)
        shard_ids.append(shard)
        slot_offsets.append(rows_per_shard[shard])
        rows_per_shard[shard] += key_range.rows

    # Partition the window by key range rather than by shard, so a large shard is spread across many tasks.
    key_col = get_unused_column_name(docs, "key")
    range_col = get_unused_column_name(docs, "range")
    keyed_df = docs.withColumn(key_col, key)
    keyed_df = keyed_df.withColumn(
        range_col,
        _search_sorted(col(key_col), [key_range.low for key_range in ranges[1:]]),
    )
    row_number = F.row_number().over(
        Window.partitionBy(range_col).orderBy(key_col, "doc_id")
    )
    shard_columns = {
        "size": size,
        "shard": get(array_literal(shard_ids, "int"), range_col),
        "slot": get(array_literal(slot_offsets, "bigint"), range_col) + row_number - 1,
    }
    return keyed_df.withColumns(shard_columns).drop(key_col, range_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write :func:`shard_documents` output to a new ``path``, partitioned by shard with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _refine_key_ranges(
    keyed_df: DataFrame, num_shards: int, tolerance: float
) -> list[KeyRange]:
    """Split the key space until no range is too coarse. Ranges are split 16 ways, so few iterations are needed."""
    num_partitions = get_shuffle_partitions(keyed_df.sparkSession)
    num_ranges = max(PROBES_PER_RANGE * num_shards, 4 * num_partitions)
    probes = {
        (2**64 * step // num_ranges - 2**63) & ~ID_MASK for step in range(1, num_ranges)
    }
    while True:
        ranges = _histogram(keyed_df, sorted(probes))
        ranges_to_split = list(
            _find_ranges_to_split(ranges, num_shards, tolerance, num_partitions)
        )
        if not ranges_to_split:
            return ranges
        probes = {key_range.low for key_range in ranges}.union(
            *(key_range.probes() for key_range in ranges_to_split)
        )


def _histogram(keyed_df: DataFrame, probes: list[int]) -> list[KeyRange]:
    """Return the non-empty ranges between probes, sorted by key. Each task shuffles only one row per range."""
    agg_exprs = [F.min("key"), F.max("key"), count("*"), F.sum("size"), F.max("size")]
    histogram_df = (
        keyed_df.select("*", _search_sorted(col("key"), probes).alias("range"))
        .groupBy("range")
        .agg(*agg_exprs)
    )
    return sorted(KeyRange(*row) for row in histogram_df.drop("range").collect())


def _find_ranges_to_split(
    ranges: list[KeyRange], num_shards: int, tolerance: float, num_partitions: int
) -> Iterator[KeyRange]:
    """Yield splittable ranges that contain a shard boundary too far from both ends or exceed the mean partition size."""
    total_bytes = sum(key_range.size for key_range in ranges)
    max_doc_size = max((key_range.largest for key_range in ranges), default=0)
    shard_size = total_bytes / num_shards
    tolerance_bytes = tolerance * shard_size
    for key_range, byte_offset in _with_byte_offsets(ranges):
        if key_range.low == key_range.high or (
            key_range.is_one_group() and key_range.size <= max_doc_size
        ):
            continue
        next_boundary = ((byte_offset + tolerance_bytes) // shard_size + 1) * shard_size
        if (
            next_boundary < byte_offset + key_range.size - tolerance_bytes
            or key_range.size * num_partitions > total_bytes
        ):
            yield key_range


def _with_byte_offsets(ranges: list[KeyRange]) -> Iterator[tuple[KeyRange, int]]:
    return zip(ranges, accumulate((key_range.size for key_range in ranges), initial=0))


def _search_sorted(key: Column, bounds: list[int]) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``key``, using binary search."""
    bounds_array = array_literal(bounds, "bigint")
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "int"
    )
    return aggregate(
        steps,
        lit(0),
        lambda rank, step: when(
            get(bounds_array, rank + step - 1) <= key, rank + step
        ).otherwise(rank),
    )
