"""Counting and ranking terms."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    inline,
    lit,
    log,
    pmod,
    spark_partition_id,
    substring_index,
    try_divide,
    when,
)

from starsift.functions.numbers import rounded_sort_key
from starsift.operators.joins import lookup_join
from starsift.operators.ranking import top_k, top_k_per_group
from starsift.scratch import materialize

# A frequent-items sketch that tracks t items has a count error of at most this factor times rows / t.
SKETCH_ERROR_FACTOR = 2.625
MAX_TRACKED_ITEMS = 1_000_000
SKETCH_SHARDS = 4_096


def count_terms(
    tokens: DataFrame, group_cols: Sequence[str] = (), term: str = "token"
) -> DataFrame:
    """Count the ``occurrences`` of each term, overall or per group."""
    return tokens.groupBy(*group_cols, term).agg(count("*").alias("occurrences"))


def top_terms(
    counts: DataFrame, n: int, group_cols: Sequence[str] = (), term: str = "token"
) -> DataFrame:
    """Return the top ``n`` terms by ``occurrences``, overall or per group, breaking ties in code point order."""
    order_by = [desc("occurrences"), term]
    return (
        top_k_per_group(counts, group_cols, order_by, n)
        if group_cols
        else top_k(counts, order_by, n)
    )


def term_weights(
    counts: DataFrame, n: int, group_cols: Sequence[str] = (), term: str = "token"
) -> DataFrame:
    """Return the top ``n`` terms for a word cloud, each with a ``weight`` relative to the most frequent term."""
    max_count = F.first("occurrences").over(
        Window.partitionBy(*group_cols).orderBy("place")
    )
    return top_terms(counts, n, group_cols, term).withColumn(
        "weight", col("occurrences") / max_count
    )


def collocations(bigrams: DataFrame, n: int) -> DataFrame:
    """Return ``(place, phrase, occurrences, score)`` for the ``n`` bigrams with the strongest positive association.

    The score is the log-likelihood ratio of the bigram's 2x2 contingency table (Dunning, "Accurate methods for the
    statistics of surprise and coincidence", 1993), which does not overrate rare words.
    """
    word_cols = {
        "first": substring_index("phrase", " ", 1),
        "second": substring_index("phrase", " ", -1),
    }
    counts = materialize(
        count_terms(bigrams, term="phrase").withColumns(word_cols), "word-pairs"
    )
    contingency = counts.withColumn(
        "all", counts.agg(F.sum("occurrences").cast("double")).scalar()
    )
    for position in word_cols:
        marginals = counts.groupBy(position).agg(
            F.sum("occurrences").cast("double").alias(f"as_{position}")
        )
        contingency = lookup_join(
            contingency, marginals, position, ["phrase"], counts=marginals
        )
    joint, first, second, total = map(
        col, ("occurrences", "as_first", "as_second", "all")
    )

    def score_cell(observed: Column, row_sum: Column, col_sum: Column) -> Column:
        return when(
            observed > 0,
            observed * log(try_divide(observed * total, row_sum * col_sum)),
        ).otherwise(0.0)

    score = 2 * (
        score_cell(joint, first, second)
        + score_cell(first - joint, first, total - second)
        + score_cell(second - joint, total - first, second)
        + score_cell(total - first - second + joint, total - first, total - second)
    )
    candidates = contingency.filter(joint * total > first * second).select(
        "phrase", "occurrences", score.alias("score")
    )
    return top_k(candidates, [rounded_sort_key("score").desc(), "phrase"], n)


def frequent_terms(df: DataFrame, term: str, share: float) -> DataFrame:
    """Return approximate heavy hitters as ``(term, occurrences, total)``, without counting every term.

    Every term in at least ``share`` of the rows is reported, none in less than half of that, and the error in
    ``occurrences`` is below half of ``share * total``. Tasks shuffle a bounded-size sketch instead of their terms. The
    sketches are merged per shard, and the shard errors sum to the same bound as a single sketch over all rows.
    """
    # A sketch overcounts by at most epsilon and omits only terms below 2 * epsilon, so 3 * epsilon <= share / 2.
    epsilon = share / 6
    sketch_size = math.ceil(SKETCH_ERROR_FACTOR / epsilon)
    if not 0 < share <= 1 or sketch_size > MAX_TRACKED_ITEMS:
        raise ValueError(
            f"A share of {share} is outside what a sketch can resolve; count the terms exactly."
        )
    sketch = call_function(
        "approx_top_k", col(term), lit(sketch_size), lit(sketch_size)
    )
    sharded = df.select(
        term, pmod(spark_partition_id(), lit(SKETCH_SHARDS)).alias("shard")
    )
    sketches = materialize(
        sharded.groupBy("shard").agg(sketch.alias("found"), count("*").alias("rows")),
        "sketches",
    )
    shard_counts = sketches.select(inline("found").alias(term, "count"))
    merged_counts = shard_counts.groupBy(term).agg(F.sum("count").alias("occurrences"))
    estimates = merged_counts.withColumn("total", sketches.agg(F.sum("rows")).scalar())
    return estimates.filter(col("occurrences") >= col("total") * (share / 2 + epsilon))
