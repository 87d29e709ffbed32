"""Deterministic sampling and partitioning, reproducible across runs and clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2

from starsift.operators.ranking import top_k
from starsift.scratch import drop_materialized, materialize

ROWS_PER_PARTITION = 100_000

_DIGEST_VALUES = 16**64


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], num_rows: int
) -> DataFrame:
    """Repartition and sort ``df`` so that its layout depends only on its unique ``key_cols`` and ``num_rows``.

    Seeded algorithms draw random numbers per partition, so this makes them reproducible. Each partition has at most
    about ``ROWS_PER_PARTITION`` rows.
    """
    return df.repartition(
        1 + num_rows // ROWS_PER_PARTITION, *key_cols
    ).sortWithinPartitions(*key_cols)


def digest_sample(df: DataFrame, key: str, n: int, population: int) -> DataFrame:
    """Sample the ``n`` rows whose unique ``key`` has the smallest SHA-256 digest, with their ``place`` in that order.

    The sample is uniform and independent of row order, and a larger sample contains every smaller one.
    ``population`` is the row count of ``df``. It is used to estimate a digest cutoff, above which rows are filtered
    out at the scan. The cutoff keeps ``2n + 1000`` rows on average and is raised if it keeps fewer than ``n``.
    """
    cutoff = max(_DIGEST_VALUES * (2 * n + 1000) // max(population, 1), 1)
    hashed = df.withColumn("_digest", sha2(key, 256))
    while cutoff < _DIGEST_VALUES:
        sample = materialize(
            top_k(
                hashed.filter(col("_digest") <= f"{cutoff:064x}"), ["_digest", key], n
            ),
            "sample",
        )
        if sample.count() == n:
            return sample.orderBy("place").drop("_digest")
        drop_materialized(sample)
        cutoff *= 64
    return top_k(hashed, ["_digest", key], n).drop("_digest")
