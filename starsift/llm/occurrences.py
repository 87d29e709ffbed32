"""Skew-tolerant matching of duplicates to their first occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, pmod, struct

from starsift.llm.documents import KEY_COLUMNS
from starsift.operators.joins import HotKeys
from starsift.scratch import materialize

OCCURRENCE_KEY_COLUMNS = [*KEY_COLUMNS, "position"]


def match_first_occurrence(
    occurrences_df: DataFrame, sample_df: DataFrame | None = None
) -> DataFrame:
    """Return ``(hash, id, digest, position, ...)`` rows that repeat a hash, with its first occurrence as ``source``.

    A hash that occurs ``n`` times yields ``n - 1`` matches rather than all pairs, and the rows are shuffled once.
    Hashes too frequent for one task are salted, then the first occurrences for each salt are compared. These hot keys
    are detected in ``sample_df`` if provided, which affects load balancing but never the result.
    """
    occurrence = struct(
        *OCCURRENCE_KEY_COLUMNS,
        *occurrences_df.drop("hash", *OCCURRENCE_KEY_COLUMNS).columns,
    )
    # Both broadcasts have one row per hot hash, and there are at most a few hot hashes per shuffle partition.
    hot_keys_df = HotKeys.measure(
        occurrences_df if sample_df is None else sample_df, "hash"
    ).pieces.toDF("hash", "pieces")
    salt = pmod(F.hash(*OCCURRENCE_KEY_COLUMNS), col("pieces"))
    salted_df = occurrences_df.join(broadcast(hot_keys_df), "hash", "left").select(
        *occurrences_df.columns, salt.alias("piece")
    )
    matched_df = salted_df.withColumn(
        "source", F.min(occurrence).over(Window.partitionBy("hash", "piece"))
    )
    is_duplicate = col("source") != occurrence
    is_hot = col("piece").isNotNull()
    matched_df = materialize(matched_df.filter(is_duplicate | is_hot), "matches")

    earliest_df = (
        matched_df.filter(is_hot).groupBy("hash").agg(F.min("source").alias("earliest"))
    )
    joined_df = matched_df.join(broadcast(earliest_df), "hash", "left")
    return joined_df.select(
        *occurrences_df.columns, coalesce("earliest", "source").alias("source")
    ).filter(is_duplicate)
