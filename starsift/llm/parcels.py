"""Shuffle a few integers per corpus word in compressed blocks instead of one Spark row per word.

A block holds one task's rows for one ``address``: a hash bucket or a group of documents. Spark groups the blocks by
address. Each row then uses roughly the bytes its values need and adds no per-row JVM overhead.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starsift.llm.arrays import sizes_to_offsets, find_run_starts

SHUFFLE_BLOCK_SCHEMA = "address long, rows long, payload binary"

# Approximate number of rows a task deserializes at once.
GROUP_ROWS = 1 << 20


def serialize_blocks(addresses: np.ndarray, rows: np.ndarray) -> pa.Table:
    """Serialize rows of 64-bit integers into one compressed block per address."""
    order = np.argsort(addresses, kind="stable")
    codec = pa.Codec("zstd", 1)
    addresses = addresses[order]
    row_bytes = rows.take(order, axis=0).view(np.uint8)
    bounds = np.append(find_run_starts(addresses), len(addresses))
    # Transpose so the high-order bytes of small integers form long runs that compress well.
    byte_planes = (
        np.ascontiguousarray(row_bytes[start:stop].T)
        for start, stop in pairwise(bounds.tolist())
    )
    payloads = pa.array(
        [codec.compress(plane.ravel(), asbytes=True) for plane in byte_planes],
        pa.binary(),
    )
    return pa.table(
        {
            "address": addresses[bounds[:-1]].astype(np.int64),
            "rows": np.diff(bounds),
            "payload": payloads,
        }
    )


def deserialize_blocks(blocks: pa.Table, columns: int) -> np.ndarray:
    """Deserialize ``blocks`` into a single array of rows."""
    bounds = sizes_to_offsets(blocks["rows"].to_numpy())
    codec = pa.Codec("zstd")
    rows = np.empty((bounds[-1], columns), np.int64)
    for (start, stop), payload in zip(pairwise(bounds.tolist()), blocks["payload"]):
        row_bytes = rows[start:stop].view(np.uint8)
        byte_planes = np.frombuffer(
            codec.decompress(payload.as_buffer(), row_bytes.size), np.uint8
        )
        row_bytes[:] = byte_planes.reshape(-1, stop - start).T
    return rows


def count_rows(blocks_df: DataFrame) -> int:
    """Return the total number of rows in materialized blocks."""
    return blocks_df.agg(F.sum("rows")).first()[0] or 0


def cogroup_blocks(
    blocks_df: DataFrame,
    lookup_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup materialized blocks with ``lookup_df`` by address and apply ``func`` to each group.

    An address with too many rows for one task is salted, and its ``lookup_df`` rows are replicated for each salt.
    """
    # The broadcast has one row per address.
    salt_counts_df = broadcast(
        blocks_df.groupBy("address").agg(
            ceil(F.sum("rows") / GROUP_ROWS).alias("pieces")
        )
    )
    block_salt = pmod(xxhash64("payload"), col("pieces"))
    all_salts = explode(sequence(lit(0), col("pieces") - 1))
    grouped_blocks, grouped_lookup = (
        df.join(salt_counts_df, "address")
        .withColumn("piece", salt)
        .drop("pieces")
        .groupBy("address", "piece")
        for df, salt in ((blocks_df, block_salt), (lookup_df, all_salts))
    )
    return grouped_blocks.cogroup(grouped_lookup).applyInArrow(
        lambda blocks, lookup_rows: func(blocks, lookup_rows), schema
    )
