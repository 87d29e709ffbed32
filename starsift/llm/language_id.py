"""Language identification with a byte-level bidirectional recurrent network.

The network processes text in consecutive windows and predicts language probabilities for every byte. Document-level
probabilities are mean-pooled over all bytes, so for multilingual text they represent each language's proportion.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from starsift.frames import create_literal_df
from starsift.functions.columns import array_literal
from starsift.llm import gru
from starsift.llm.arrays import expand_ranges, find_run_starts
from starsift.llm.batches import get_binary_buffers, sliced_udf
from starsift.llm.documents import with_derived_columns, sanitized_text
from starsift.llm.model_files import read_fields, write_model
from starsift.operators.ranking import top_k_per_group

UNDETERMINED = "und"
MODEL_KIND = "language ID"

WINDOW_SIZE = 128
HIDDEN_SIZE = 12
SAMPLE_SIZE = 8_000
EXCERPT_BYTES = 1_024
TRAINING_STEPS = 200
TRAINING_BATCH_SIZE = 48
INFERENCE_BATCH_SIZE = 512


class LanguageModel(NamedTuple):
    """Sorted language labels and the trained classifier, which is ``None`` if there are no labels."""

    languages: list[str]
    network: gru.Network | None


def fit(
    docs: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    hidden_size: int = HIDDEN_SIZE,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Training uses at most ``sample_size`` documents, with an equal quota per language, and a random 1,024-byte excerpt
    from each. Both are selected by row hash, so the model does not depend on how the input is partitioned.
    """
    labelled_df = docs.filter(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string"),
        sanitized_text().cast("binary").alias("bytes"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    language_counts = dict(
        labelled_df.groupBy("lang").count().limit(sample_size + 1).collect()
    )
    if not language_counts:
        return LanguageModel([], None)
    if len(language_counts) > sample_size:
        raise ValueError(
            f"There are more languages than a sample of {sample_size} documents can cover."
        )

    # Downsample each language to a few times its quota during the scan, so the shuffle does not grow with the corpus.
    quota = sample_size // len(language_counts)
    strides = [
        (lang, max(1, count // (2 * quota + 100)))
        for lang, count in language_counts.items()
    ]
    with_stride_df = labelled_df.join(
        broadcast(
            create_literal_df(docs.sparkSession, strides, "lang string, stride long")
        ),
        "lang",
    )
    start = pmod(
        F.hash("draw"), greatest(octet_length("bytes") - EXCERPT_BYTES + 1, lit(1))
    )
    excerpts_df = with_stride_df.filter(pmod("draw", "stride") == 0).select(
        "lang", "draw", substring("bytes", start + 1, EXCERPT_BYTES).alias("bytes")
    )
    sample = top_k_per_group(
        excerpts_df.distinct(), ["lang"], ["draw"], quota
    ).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("place", "ascending")])
    labels = sample["lang"].combine_chunks().dictionary_encode()

    rng = np.random.default_rng(seed)
    batches = _iter_training_batches(
        sample["bytes"].combine_chunks(), labels.indices.to_numpy(), rng
    )
    network = gru.train(
        gru.Network.initial(hidden_size, len(labels.dictionary), rng), batches, steps
    )
    return LanguageModel(labels.dictionary.to_pylist(), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability as ``score``, and a ``lang_probabilities`` map covering all languages.

    Prediction reads only ``text`` and processes it in full with bounded memory. Text that is null or has no letters
    gets ``und``, score 0 and null probabilities, as does all text if the model is empty. Ties are broken
    alphabetically. Rows are classified independently, with no shuffle, so ids may be null or duplicated.
    """
    languages = array_literal(model.languages, "string")

    def build_prediction_columns(probabilities: Column) -> dict[str, Column]:
        top_language = get(
            languages,
            array_position(probabilities, array_max(probabilities)).cast("int") - 1,
        )
        return {
            "lang_pred": coalesce(top_language, lit(UNDETERMINED)),
            "score": coalesce(array_max(probabilities), lit(0.0)),
            "lang_probabilities": map_from_arrays(languages, probabilities),
        }

    probabilities_udf = sliced_udf(
        docs.sparkSession, partial(_pool_probabilities, model=model), "array<double>"
    )
    return with_derived_columns(
        docs, probabilities_udf(_classifiable_text(model)), build_prediction_columns
    )


def label_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``: byte ranges with the same predicted language, as ``start``, ``stop`` and ``lang``.

    The spans cover the whole text. The array is empty where :func:`identify_language` returns ``und``.
    """
    spans_udf = sliced_udf(
        docs.sparkSession,
        partial(_predict_spans, model=model),
        "array<struct<start:int,stop:int,lang:string>>",
    )
    return docs.withColumn("lang_spans", spans_udf(_classifiable_text(model)))


def save(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a model to a new directory, so another application can :func:`load` it for inference."""
    write_model(spark, path, MODEL_KIND, model._asdict())


def load(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by :func:`save`, restoring its exact weights."""
    fields = read_fields(spark, path, MODEL_KIND)
    weights = [np.array(values, np.float32) for values in fields["network"] or ()]
    return LanguageModel(
        fields["languages"], gru.Network(*weights) if weights else None
    )


def _has_letter() -> Column:
    return sanitized_text().rlike(r"\p{L}")


def _classifiable_text(model: LanguageModel) -> Column:
    return when(_has_letter() & lit(bool(model.languages)), sanitized_text()).otherwise(
        ""
    )


def _build_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Build a matrix of byte ids with one window per column, padded from each stop offset onward."""
    positions = starts + np.arange(WINDOW_SIZE)[:, None]
    return np.where(
        positions < stops, data.take(positions, mode="clip"), np.int16(gru.PADDING_ID)
    )


def _iter_training_batches(
    excerpts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows, sampling labels uniformly. ``excerpts`` must be sorted by label."""
    data, offsets = get_binary_buffers(excerpts)
    label_starts = find_run_starts(labels)
    label_counts = np.bincount(labels)
    while True:
        batch_labels = rng.integers(len(label_counts), size=TRAINING_BATCH_SIZE)
        excerpt_indices = label_starts[batch_labels] + rng.integers(
            label_counts[batch_labels]
        )
        starts = offsets[excerpt_indices]
        stops = offsets[excerpt_indices + 1]
        yield _build_windows(
            data,
            starts + rng.integers(np.maximum(stops - starts - WINDOW_SIZE, 0) + 1),
            stops,
        ), batch_labels


def _predict_positions(
    texts: pa.Array, model: LanguageModel
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield text indices, per-byte probabilities and a non-padding mask for each batch of windows, in order."""
    data, offsets = get_binary_buffers(texts)
    text_indices, window_indices = expand_ranges(
        np.zeros(len(texts), np.int64), -(-np.diff(offsets) // WINDOW_SIZE)
    )
    for batch_start in range(0, len(text_indices), INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + INFERENCE_BATCH_SIZE)
        windows = _build_windows(
            data,
            offsets[text_indices[batch]] + window_indices[batch] * WINDOW_SIZE,
            offsets[text_indices[batch] + 1],
        )
        yield text_indices[batch], model.network.probabilities(
            windows
        ), windows != gru.PADDING_ID


def _pool_probabilities(texts: pa.Array, model: LanguageModel) -> pa.Array:
    totals = np.zeros((len(texts), len(model.languages)))
    for text_indices, probabilities, valid_mask in _predict_positions(texts, model):
        np.add.at(
            totals, text_indices, (probabilities * valid_mask[:, None]).sum(axis=0).T
        )
    # Round because the last digits of float32 products depend on a window's position in its batch.
    return pa.array(
        [(row / row.sum()).round(5) if row.any() else None for row in totals],
        pa.list_(pa.float64()),
    )


def _predict_spans(texts: pa.Array, model: LanguageModel) -> pa.Array:
    offsets = get_binary_buffers(texts)[1]
    batch_predictions = [
        probabilities.argmax(axis=1).T[valid_mask.T]
        for _, probabilities, valid_mask in _predict_positions(texts, model)
    ]
    labels = np.concatenate([np.zeros(0, np.int64), *batch_predictions])
    bounds = np.union1d(find_run_starts(labels), offsets).astype(np.int32)
    starts, stops = bounds[:-1], bounds[1:]
    text_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
    span_languages = pa.array(model.languages, pa.string()).take(labels[starts])
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts, span_languages],
        ["start", "stop", "lang"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), spans
    )
