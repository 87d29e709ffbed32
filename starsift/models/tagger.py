"""A part-of-speech tagger based on spelling and context features.

The model is naive Bayes. Training is a single deterministic aggregation that produces a count table, which grows with
the corpus. Tagging broadcasts that table if it is small enough. Otherwise it broadcasts the most frequent features,
which cover most occurrences, and joins only the tokens that may have a rare feature to the rest of the table.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    arrow_udf,
    bitmap_construct_agg,
    col,
    collect_list,
    explode,
    floor,
    get,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    struct,
    substring,
    xxhash64,
)

from starsift import files
from starsift.functions.text import guess_pos_tag
from starsift.models.holdout import is_held_out_sentence
from starsift.operators.joins import HotKeys, fits_broadcast
from starsift.scratch import drop_materialized, materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Additive smoothing, scaled by a feature's number of distinct tags, so ambiguous features penalize unseen tags less.
SMOOTHING = 0.01

# Bias feature shared by every token, so its counts are the overall tag frequencies.
ANY_TOKEN = 0

# Maximum number of counts to broadcast when the full model is too large. Each takes about 25 bytes.
MAX_BROADCAST_COUNTS = 1_000_000

# Size of the Bloom filter of rare features (8 MB). As it fills, false positives send more tokens through the join.
BLOOM_FILTER_BITS = 1 << 26

# Number of bits in a Spark bitmap.
BITMAP_BITS = 1 << 15


@dataclass(frozen=True)
class Tagger:
    """A trained tagger, backed by a materialized table of counts per feature hash (``cue``) and ``tag``."""

    counts: DataFrame

    @classmethod
    def train(cls, sentences: DataFrame) -> Tagger:
        """Train on the sentences whose ``pos_tags`` and ``tokens`` have the same length."""
        labelled = _tokens_with_context(
            sentences.filter(array_size("tokens") == array_size("pos_tags")),
            ["pos_tags"],
        )
        features = array_append(_feature_hashes(), lit(ANY_TOKEN).cast("bigint"))
        occurrences = labelled.select(
            get("pos_tags", "pos").alias("tag"), explode(features).alias("cue")
        ).dropna()
        return cls(materialize(occurrences.groupBy("cue", "tag").count(), "cue-counts"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Tagger | None:
        """Load the tagger saved at ``path``, or return ``None`` if it is missing or incomplete."""
        return cls(spark.read.parquet(path)) if files.is_complete(spark, path) else None

    def save(self, path: str) -> Tagger:
        """Write the tagger to ``path``, which must be new or empty, and return the reloaded tagger."""
        spark = self.counts.sparkSession
        if files.list_names(spark, path):
            raise FileExistsError(
                f"{path} is not empty; choose another folder for the tagger."
            )
        self.counts.write.parquet(path, mode="append")
        files.mark_complete(spark, path)
        return Tagger.load(spark, path)

    def tag(self, sentences: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return one ``(*keep_cols, pos, token, pos_tag)`` row per non-null element of each sentence's ``tokens``.

        An empty model guesses from the token's first character. A large model scans ``sentences`` twice.
        """
        totals = self.counts.filter(col("cue") == ANY_TOKEN).toArrow().sort_by("tag")
        tag_counts = collect_list(struct("tag", "count")).alias("seen")
        feature_counts = self.counts.groupBy("cue").agg(
            tag_counts, F.sum("count").alias("uses")
        )
        if not totals.num_rows:
            tagged = _tokens_with_context(sentences, keep_cols).withColumn(
                "pos_tag", guess_pos_tag("token")
            )
        elif fits_broadcast(self.counts):
            tagged = _tag_by_broadcast(sentences, keep_cols, feature_counts, totals)
        else:
            tagged = _tag_by_join(sentences, keep_cols, feature_counts, totals)
        return tagged.select(*keep_cols, "pos", "token", "pos_tag")


def tag_all_sentences(sentences: DataFrame) -> DataFrame:
    """Train on the sentences that are not held out, and tag every token of every sentence."""
    flagged = sentences.withColumn("held_out", is_held_out_sentence())
    tagged = Tagger.train(flagged.filter(~col("held_out"))).tag(
        flagged, ["sentence_id", "held_out"]
    )
    return tagged.select(
        "sentence_id", "pos", "token", "held_out", col("pos_tag").alias("predicted_tag")
    )


def _tokens_with_context(sentences: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per non-null token, with its shape and the lowercased previous, current and next tokens."""
    exploded = sentences.select(
        *keep_cols, "tokens", posexplode_outer("tokens").alias("pos", "token")
    )
    tokens = exploded.dropna(subset="token")
    offsets = {"before": -1, "word": 0, "after": 1}
    context = [
        lower(get("tokens", col("pos") + offset)).alias(name)
        for name, offset in offsets.items()
    ]
    return tokens.select(
        *keep_cols, "pos", "token", guess_pos_tag("token").alias("shape"), *context
    )


def _feature_hashes() -> Column:
    suffixes = [substring("word", -length, length) for length in (1, 2, 3)]
    templates = [
        ("token",),
        ("word",),
        ("shape", isnull("before")),
        *(("shape", suffix) for suffix in suffixes),
        ("before",),
        ("after",),
        ("before", "shape", suffixes[0]),
        ("before", "word"),
        ("word", "after"),
    ]
    return array(
        *[
            xxhash64(lit(template_id), *cols)
            for template_id, cols in enumerate(templates)
        ]
    )


def _tag_by_broadcast(
    sentences: DataFrame,
    keep_cols: Sequence[str],
    feature_counts: DataFrame,
    totals: pa.Table,
) -> DataFrame:
    model = _broadcast_feature_counts(feature_counts)

    @arrow_udf("string")
    def predict(features: pa.Array) -> pa.Array:
        return _predict_tags(
            len(features), *_lookup_tag_counts(features, *model.value), totals
        )

    # The UDF is deterministic, but marking it nondeterministic stops a filter on the tag from evaluating it twice.
    return _tokens_with_context(sentences, keep_cols).withColumn(
        "pos_tag", predict.asNondeterministic()(_feature_hashes())
    )


def _tag_by_join(
    sentences: DataFrame,
    keep_cols: Sequence[str],
    feature_counts: DataFrame,
    totals: pa.Table,
) -> DataFrame:
    """Tag tokens map-side if their features are all frequent or unknown. Materialize and shuffle only the rest."""
    feature_counts = materialize(feature_counts, "evidence")
    rare_threshold = _rare_feature_threshold(feature_counts)
    if not rare_threshold:
        tagged = _tag_by_broadcast(sentences, keep_cols, feature_counts, totals)
        drop_materialized(feature_counts)
        return tagged
    is_rare = col("uses") <= rare_threshold
    model = _broadcast_feature_counts(feature_counts.filter(~is_rare))
    bloom_filter = _sieve(feature_counts.filter(is_rare))

    @arrow_udf("array<int>")
    def find_rare_candidates(features: pa.Array) -> pa.Array:
        return _find_rare_candidates(features, model.value[0], bloom_filter.value)

    @arrow_udf("string")
    def predict_or_null(features: pa.Array) -> pa.Array:
        needs_join = (
            _find_rare_candidates(features, model.value[0], bloom_filter.value)
            .value_lengths()
            .to_numpy()
            > 0
        )
        return pc.if_else(
            needs_join,
            None,
            _predict_tags(
                len(features), *_lookup_tag_counts(features, *model.value), totals
            ),
        )

    @arrow_udf("string")
    def predict(features: pa.Array, rare_counts: pa.Array) -> pa.Array:
        token_indices, tag_counts = _lookup_tag_counts(features, *model.value)
        all_counts = pa.concat_arrays(
            [tag_counts.cast(rare_counts.type.value_type), rare_counts.flatten()]
        )
        return _predict_tags(
            len(features),
            np.append(token_indices, _parent_indices(rare_counts)),
            all_counts,
            totals,
        )

    tokens = _tokens_with_context(sentences, keep_cols)
    resolved = tokens.withColumn(
        "pos_tag", predict_or_null.asNondeterministic()(_feature_hashes())
    ).dropna(subset="pos_tag")
    pending = tokens.withColumn(
        "_asked", find_rare_candidates.asNondeterministic()(_feature_hashes())
    ).filter(array_size("_asked") > 0)
    pending = materialize(
        pending.withColumn("_row", monotonically_increasing_id()), "rare-tokens"
    )
    lookup_keys = pending.withColumn("_kind", explode("_asked")).select(
        "_row", get(_feature_hashes(), "_kind").alias("cue")
    )
    hot_keys = HotKeys.measure(lookup_keys, "cue")
    # Force a sort-merge join: both sides grow with the input, so a small size on disk does not justify a broadcast.
    matches = hot_keys.join(
        hot_keys.scatter(lookup_keys, ["_row"]),
        feature_counts.filter(is_rare),
        merge=True,
    )
    counts_by_token = matches.groupBy("_row").agg(collect_list("seen").alias("_rare"))
    joined = pending.join(counts_by_token.hint("merge"), "_row", "left")
    return resolved.union(
        joined.select(
            *tokens.columns, predict.asNondeterministic()(_feature_hashes(), "_rare")
        )
    )


def _rare_feature_threshold(feature_counts: DataFrame) -> int:
    """Return the lowest frequency such that more frequent features total at most ``MAX_BROADCAST_COUNTS`` entries."""
    # Safe to collect: frequencies that sum to n have fewer than sqrt(2n) distinct values.
    histogram = feature_counts.groupBy("uses").agg(F.sum(array_size("seen"))).collect()
    remaining = MAX_BROADCAST_COUNTS
    for frequency, num_entries in sorted(histogram, reverse=True):
        if (remaining := remaining - num_entries) < 0:
            return frequency
    return 0


def _sieve(feature_counts: DataFrame) -> Broadcast:
    """Broadcast a single-hash Bloom filter of ``BLOOM_FILTER_BITS`` bits. An unset bit means a feature is absent."""
    bit_index = pmod("cue", lit(BLOOM_FILTER_BITS))
    bitmaps = feature_counts.groupBy(floor(bit_index / BITMAP_BITS)).agg(
        bitmap_construct_agg(bit_index % BITMAP_BITS)
    )
    bloom_filter = np.zeros(
        (BLOOM_FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8
    )
    for bucket, bitmap in bitmaps.collect():
        bloom_filter[bucket] = np.frombuffer(bitmap, np.uint8)
    return feature_counts.sparkSession.sparkContext.broadcast(bloom_filter.ravel())


def _find_rare_candidates(
    features: pa.Array, frequent_hashes: np.ndarray, bloom_filter: np.ndarray
) -> pa.Array:
    """Return the indices of each token's features that match ``bloom_filter`` and are not in ``frequent_hashes``."""
    hashes = features.flatten().to_numpy()
    bit_indices = hashes & (BLOOM_FILTER_BITS - 1)
    hits = np.flatnonzero((bloom_filter[bit_indices >> 3] >> (bit_indices & 7)) & 1)
    _, is_frequent = _find_feature_indices(hashes[hits], frequent_hashes)
    token_indices, template_ids = np.divmod(
        hits[~is_frequent], len(hashes) // max(len(features), 1)
    )
    offsets = np.searchsorted(token_indices, np.arange(len(features) + 1))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), template_ids.astype(np.int32)
    )


def _broadcast_feature_counts(feature_counts: DataFrame) -> Broadcast:
    table = feature_counts.select("cue", "seen").toArrow().sort_by("cue")
    return feature_counts.sparkSession.sparkContext.broadcast(
        (table["cue"].to_numpy(), table["seen"].combine_chunks())
    )


def _find_feature_indices(
    hashes: np.ndarray, known_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's index in the sorted ``known_hashes``, and a mask of the hashes that were found."""
    indices = np.searchsorted(known_hashes, hashes)
    return indices, (
        known_hashes.take(indices, mode="clip") == hashes
        if len(known_hashes)
        else np.zeros(len(indices), bool)
    )


def _lookup_tag_counts(
    features: pa.Array, known_hashes: np.ndarray, tag_counts: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return the token index and tag counts for each feature found in ``known_hashes``."""
    indices, found = _find_feature_indices(features.flatten().to_numpy(), known_hashes)
    return _parent_indices(features)[found], tag_counts.take(indices[found])


def _predict_tags(
    tokens: int, token_indices: np.ndarray, tag_counts: pa.Array, totals: pa.Table
) -> pa.Array:
    """Return each token's highest-scoring tag, given its features' ``tag_counts``. Unknown features are ignored."""

    def quantize_log(values: np.ndarray) -> np.ndarray:
        # Round to integers so that scores do not depend on summation order.
        return np.rint(1024 * np.log(values))

    tags = totals["tag"].combine_chunks()
    tag_totals = totals["count"].to_numpy()
    entries = tag_counts.flatten()
    scores = np.outer(
        1 - np.bincount(token_indices, minlength=tokens), quantize_log(tag_totals)
    )
    feature_indices = _parent_indices(tag_counts)
    score_indices = (
        token_indices[feature_indices] * len(tags)
        + pc.index_in(entries.field("tag"), tags).to_numpy()
    )
    smoothing = SMOOTHING * tag_counts.value_lengths().to_numpy()[feature_indices]
    feature_scores = np.bincount(
        score_indices,
        quantize_log(1 + entries.field("count").to_numpy() / smoothing),
        scores.size,
    )
    return tags.take((scores + feature_scores.reshape(scores.shape)).argmax(axis=1))


def _parent_indices(lists: pa.Array) -> np.ndarray:
    return np.arange(len(lists)).repeat(lists.value_lengths().fill_null(0).to_numpy())
