"""Perplexity under a hierarchical Pitman-Yor bigram model (Teh, 2006), fitted to a whole corpus by Gibbs sampling.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that follow it.
Each table adds a customer to a shared parent restaurant, whose base distribution is uniform over the vocabulary plus
one unknown word.

Each sweep runs two distributed steps. First, each cell of the bigram matrix resamples its table counts, conditioned on
samples of the parent word probabilities and of each restaurant's auxiliary variable. Then each vocabulary bucket
aggregates those counts and resamples the parent's. The driver collects only a few thousand values per bucket, from
which it samples the strengths. Every RNG is seeded by sweep and by cell or bucket, so task retries are deterministic
and all cells in a row draw the same values for that row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    lit,
    octet_length,
    sequence,
)

from starsift import files
from starsift.frames import create_literal_df
from starsift.llm import seating
from starsift.llm.arrays import mix64, find_run_starts
from starsift.llm.bigram_grid import (
    BOUNDARY_HASH,
    PARTS_SCHEMA,
    CorpusCounts,
    Part,
    as_batch,
    iter_cell_tokens,
    count_bigrams,
    factorise,
    compress_arrays,
    iter_parts,
    map_parts_by_key,
    replicate_to_cells,
    decompress_arrays,
)
from starsift.llm.documents import (
    KEY_COLUMNS,
    join_results,
    key_columns,
    sanitized_text,
)
from starsift.llm.model_files import read_fields, write_model
from starsift.scratch import drop_materialized, materialize, prompt_shuffle_cleanup
from starsift.session import session_settings

MODEL_KIND = "Pitman-Yor"

BURN_IN_SWEEPS = 4
NUM_SAMPLES = 3
TEXT_BYTES_PER_CELL = 32 << 20

# Additive smoothing constant for the baseline unigram model.
BASE_SMOOTHING = 0.1

# A single part can be several megabytes, so default-sized Arrow batches would use most of a task's memory.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

REQUEST_PART_NAME = "request"
SCORES_SCHEMA = "id long, digest long, copies long, n_tokens long, n_known long, base_score double, score double"
SUM_COLUMNS = ("copies", "n_tokens", "n_known", "base_score", "score")
SUMS_PER_BATCH = 200_000

# Log probabilities are shuffled in fixed-point form, as integer multiples of this unit.
LOG_UNIT = -(2.0**-32)


class Hyperparameters(NamedTuple):
    """Parameters that stay constant throughout training."""

    side: int
    tokens: int
    words: int
    discount: float
    parent_discount: float
    seed: int


class SweepState(NamedTuple):
    """Driver-side Gibbs state: strengths, parent totals, and sampled values for the next sweep."""

    number: int
    strengths: np.ndarray
    parent_strength: float
    parent_customers: float
    parent_tables: float
    parent_weight: float
    bucket_shares: np.ndarray
    uniform_probability: float


class Model(NamedTuple):
    """Corpus counts, plus per-cell ``tables``, per-bucket ``totals`` and driver-side state for each retained sweep."""

    fixed: Hyperparameters
    counts: CorpusCounts
    tables: list[DataFrame]
    totals: list[DataFrame]
    sweeps: list[SweepState]
    bytes_per_cell: int


def fit(
    docs: DataFrame,
    burn_in: int = BURN_IN_SWEEPS,
    samples: int = NUM_SAMPLES,
    seed: int = 0,
    bytes_per_cell: int = TEXT_BYTES_PER_CELL,
) -> Model:
    """Fit the model on every token in ``docs``, retaining ``samples`` Gibbs samples after ``burn_in`` sweeps.

    Tokens are the words, with ASCII letters lowercased, plus one end token per text; null text is treated as empty.
    Duplicate rows are all counted. Empty input produces a model with an empty vocabulary. The result is independent
    of input partitioning. ``bytes_per_cell`` is the amount of text whose bigrams one task holds in memory.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError(
            "At least one seating must be kept, and the burn-in cannot be negative."
        )
    with prompt_shuffle_cleanup(docs.sparkSession), session_settings(
        docs.sparkSession, SMALL_BATCH_CONF
    ):
        counts = count_bigrams(
            _select_keyed_texts(docs),
            1 + math.isqrt(_count_text_bytes(docs) // bytes_per_cell),
        )
        discounts = (
            seating.estimate_discount(*stats[2:])
            for stats in (counts.pair_figures, counts.word_figures)
        )
        fixed = Hyperparameters(counts.side, *counts.word_figures[:2], *discounts, seed)
        model = Model(fixed, counts, [], [], [], bytes_per_cell)

        totals_df, sweep = counts.vocabulary.limit(0), None
        for sweep_index in range(1 + burn_in + samples if fixed.tokens else 0):
            sampled_df = map_parts_by_key(
                counts.cells.union(_replicate_totals_to_cells(totals_df, fixed)),
                partial(_sample_cell_tables, fixed, sweep),
            )
            if sweep_index > burn_in:
                sampled_df = materialize(sampled_df, "seating")
                model.tables.append(
                    materialize(
                        sampled_df.where(col("name") == "tables"), "pair-tables"
                    )
                )
            sums_df = sampled_df.where(col("name") != "tables")
            previous_totals_df, totals_df = totals_df, materialize(
                map_parts_by_key(sums_df, partial(_sample_parent_tables, fixed, sweep)),
                "table-totals",
            )
            sweep = _sample_sweep_state(
                fixed,
                sweep_index,
                dict(totals_df.select("key", "figures").dropna().collect()),
            )
            drop_materialized(
                sampled_df, *([] if model.sweeps else [previous_totals_df])
            )
            if sweep_index > burn_in:
                model.totals.append(totals_df)
                model.sweeps.append(sweep)
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the log10 probability of each text, and its per-token ``perplexity``.

    A token's probability is its mean predictive probability over the retained samples. Also adds ``n_tokens``,
    ``n_known`` (tokens seen in training), and ``base_score``, the log10 probability under an add-0.1 unigram model.

    All rows are preserved. Null or empty text is scored as a single end token. IDs may be null or duplicated, and
    texts are never truncated. If the model's vocabulary is empty, every token is unknown and scores are 0.
    """
    fixed, counts = model.fixed, model.counts
    model_dfs = [counts.cells, replicate_to_cells(counts.vocabulary, fixed.side)]
    for sample, (tables_df, totals_df) in enumerate(zip(model.tables, model.totals)):
        suffixed_name = concat("name", lit(f" {sample}"))
        model_dfs += [
            parts_df.withColumn("name", suffixed_name)
            for parts_df in (tables_df, _replicate_totals_to_cells(totals_df, fixed))
        ]

    # Mitigate skew by replicating hot cells, such as those holding a very common bigram, across salted keys.
    input_size_in_cells = _count_text_bytes(docs) / model.bytes_per_cell
    load_factor = col("figures")[0] / max(fixed.tokens, 1) * input_size_in_cells / 2
    copies = dict(
        counts.cells.select("key", ceil(load_factor).alias("copies"))
        .where("copies > 1")
        .collect()
    )
    hot_cells_df = broadcast(
        create_literal_df(docs.sparkSession, copies.items(), "key long, copies long")
    )
    max_salted_key = col("key") + coalesce(col("copies") - 1, lit(0)) * fixed.side**2
    salted_keys = explode(sequence("key", max_salted_key, lit(fixed.side**2)))
    replicated_df = (
        reduce(DataFrame.union, model_dfs)
        .join(hot_cells_df, "key", "left")
        .withColumn("key", salted_keys)
        .drop("copies")
    )

    requests_df = _select_keyed_texts(docs).mapInArrow(
        partial(_route_tokens_to_cells, side=fixed.side, copies=copies), PARTS_SCHEMA
    )
    colocated_df = (
        replicated_df.union(requests_df)
        .repartition("key")
        .sortWithinPartitions("key", col("name") == REQUEST_PART_NAME)
    )
    score_partition = partial(
        _score_requests,
        fixed=fixed,
        sweeps=model.sweeps,
        homes=1 + int(input_size_in_cells),
    )
    sums_df = (
        colocated_df.mapInArrow(score_partition, PARTS_SCHEMA)
        .groupBy("key")
        .applyInArrow(_sum_by_document, SCORES_SCHEMA)
    )
    with prompt_shuffle_cleanup(docs.sparkSession), session_settings(
        docs.sparkSession, SMALL_BATCH_CONF
    ):
        sums_df = materialize(sums_df, "scores")

    def build_score_columns(sums: Column) -> dict[str, Column]:
        # Rows with the same ID and text were summed together. Each has one end token, so that count is the divisor.
        return {
            **{
                name: (sums[name] / sums["copies"]).cast("long")
                for name in ("n_tokens", "n_known")
            },
            **{name: sums[name] / sums["copies"] for name in ("base_score", "score")},
            "perplexity": F.pow(10.0, -sums["score"] / sums["n_tokens"]),
        }

    return join_results(docs, sums_df, build_score_columns)


def save(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a new directory. Unsaved models are backed by scratch tables scoped to this application."""
    counts = model.counts
    fields = {
        "fixed": model.fixed._asdict(),
        "sweeps": [sweep._asdict() for sweep in model.sweeps],
        "figures": [counts.word_figures, counts.pair_figures],
        "bytes_per_cell": model.bytes_per_cell,
    }
    model_dfs = {"vocabulary": counts.vocabulary, "cells": counts.cells}
    for sweep, tables_df, totals_df in zip(model.sweeps, model.tables, model.totals):
        model_dfs |= {
            f"tables_{sweep.number}": tables_df,
            f"totals_{sweep.number}": totals_df,
        }
    write_model(spark, path, MODEL_KIND, fields, **model_dfs)


def load(spark: SparkSession, path: str) -> Model:
    """Load a model written by :func:`save`. Counts and samples are read lazily from ``path`` at scoring time."""
    fields = read_fields(spark, path, MODEL_KIND)

    def read_parts(name: str) -> DataFrame:
        return spark.read.schema(PARTS_SCHEMA).parquet(files.join_path(path, name))

    def deserialize_sweep(sweep: dict) -> SweepState:
        return SweepState(
            **{
                name: np.array(value) if isinstance(value, list) else value
                for name, value in sweep.items()
            }
        )

    fixed = Hyperparameters(**fields["fixed"])
    sweeps = list(map(deserialize_sweep, fields["sweeps"]))
    counts = CorpusCounts(
        fixed.side, read_parts("vocabulary"), read_parts("cells"), *fields["figures"]
    )
    tables, totals = (
        [read_parts(f"{name}_{sweep.number}") for sweep in sweeps]
        for name in ("tables", "totals")
    )
    return Model(fixed, counts, tables, totals, sweeps, fields["bytes_per_cell"])


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*key_columns(), sanitized_text().alias("text"))


def _count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0


def _replicate_totals_to_cells(
    totals_df: DataFrame, fixed: Hyperparameters
) -> DataFrame:
    """Replicate to each cell the restaurant totals for its row and the parent dish totals for its column."""
    return replicate_to_cells(totals_df, fixed.side).where(
        col("name").isin("row restaurants", "column dishes")
    )


def _sample_cell_tables(
    fixed: Hyperparameters, last: SweepState | None, cell: int, parts: Iterator[Part]
) -> Iterator[Part]:
    """Sample table counts for a cell's bigrams, and emit partial sums keyed by its row and column buckets."""
    data_by_name = {part.name: part.data for part in parts}
    if "pairs" not in data_by_name:
        return
    (height, width), codes, customers = decompress_arrays(data_by_name["pairs"])
    (row, column), (context_idx, word_idx) = divmod(cell, fixed.side), np.divmod(
        codes, width
    )
    # A bigram seen once always has exactly one table, so only repeated bigrams need sampling.
    tables = np.ones_like(customers)
    repeated_idx = np.flatnonzero(customers > 1)
    if last is None:
        tables[repeated_idx] = seating.initial_tables(
            customers[repeated_idx], fixed.discount
        )
    else:
        new_table_weights = _sample_new_table_weights(
            fixed, last, row, data_by_name["row restaurants"]
        )
        parent_probs = _sample_parent_probabilities(
            fixed, last, column, data_by_name["column dishes"]
        )
        weights = (
            new_table_weights[context_idx[repeated_idx]]
            * parent_probs[word_idx[repeated_idx]]
        )
        rng = _create_rng(fixed, last.number, "cell", cell)
        tables[repeated_idx] = seating.sample_table_counts(
            customers[repeated_idx], weights, fixed.discount, rng
        )

    def sum_by_index(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(index, values, size).astype(np.int64)

    yield Part(cell, "tables", compress_arrays(tables))
    yield Part(
        row,
        "row sums",
        compress_arrays(
            sum_by_index(context_idx, customers, height),
            sum_by_index(context_idx, tables, height),
        ),
    )
    yield Part(
        column, "column sums", compress_arrays(sum_by_index(word_idx, tables, width))
    )


def _sample_new_table_weights(
    fixed: Hyperparameters, last: SweepState, bucket: int, totals: bytes
) -> np.ndarray:
    customers, tables = decompress_arrays(totals)
    strengths = last.strengths[seating.size_class(customers)]
    return seating.sample_new_table_weights(
        tables,
        strengths,
        fixed.discount,
        _create_rng(fixed, last.number, "row", bucket),
    )


def _sample_parent_probabilities(
    fixed: Hyperparameters, last: SweepState, bucket: int, totals: bytes
) -> np.ndarray:
    """Sample a bucket's slice of the Dirichlet over parent word probabilities; the uniform term is not resampled."""
    customers, tables = decompress_arrays(totals)
    masses = _create_rng(fixed, last.number, "column", bucket).dirichlet(
        customers - fixed.parent_discount * tables
    )
    return last.bucket_shares[bucket] * masses + last.uniform_probability


def _sample_parent_tables(
    fixed: Hyperparameters, last: SweepState | None, bucket: int, parts: Iterator[Part]
) -> Iterator[Part]:
    """Sample a bucket's parent table counts, and emit each word's restaurant totals and parent dish totals."""
    sums = {}
    for part in parts:
        sums[part.name] = sums.get(part.name, 0) + np.stack(
            decompress_arrays(part.data)
        )
    (customers, tables), (parent_customers,) = sums["row sums"], sums["column sums"]
    if last is None:
        parent_tables = np.ones_like(parent_customers)
    else:
        weights = np.full(len(customers), last.parent_weight)
        rng = _create_rng(fixed, last.number, "parent", bucket)
        parent_tables = seating.sample_table_counts(
            parent_customers, weights, fixed.parent_discount, rng
        )
    log_likelihood = seating.strength_log_likelihood(customers, tables, fixed.discount)
    stats = np.concatenate(
        [[parent_customers.sum(), parent_tables.sum()], log_likelihood.ravel()]
    )
    yield Part(
        bucket, "restaurants", compress_arrays(customers, tables), stats.tolist()
    )
    yield Part(bucket, "dishes", compress_arrays(parent_customers, parent_tables))


def _sample_sweep_state(
    fixed: Hyperparameters, sweep_index: int, stats_by_bucket: dict[int, list[float]]
) -> SweepState:
    """Sample the strengths, the parent's auxiliary variable and the bucket shares from per-bucket statistics."""
    rng = _create_rng(fixed, sweep_index, "all", 0)
    buckets = sorted(stats_by_bucket)
    stats = np.array([stats_by_bucket[bucket] for bucket in buckets])
    strengths = seating.sample_strengths(
        stats[:, 2:].sum(axis=0).reshape(seating.SIZE_CLASSES, -1), rng
    )

    discount, (customers, tables) = fixed.parent_discount, stats[:, :2].sum(axis=0)
    log_likelihood = seating.strength_log_likelihood(
        np.array([customers]), np.array([tables]), discount
    )
    strength = seating.sample_strengths(log_likelihood, rng)[
        seating.size_class(customers)
    ]
    weight = seating.sample_new_table_weights(tables, strength, discount, rng) / (
        fixed.words + 1
    )
    *bucket_masses, uniform_mass = rng.dirichlet(
        [*(stats[:, 0] - discount * stats[:, 1]), strength + discount * tables]
    )
    shares = np.bincount(buckets, bucket_masses, fixed.side)
    return SweepState(
        sweep_index,
        strengths,
        strength,
        customers,
        tables,
        weight,
        shares,
        uniform_mass / (fixed.words + 1),
    )


def _create_rng(
    fixed: Hyperparameters, sweep_index: int, stream_name: str, key: int
) -> np.random.Generator:
    return np.random.default_rng([fixed.seed, sweep_index, key, *stream_name.encode()])


def _route_tokens_to_cells(
    batches: Iterator[pa.RecordBatch], side: int, copies: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    """Route tokens to salted cell keys. The salt is derived from the document key, so retries are deterministic."""
    for cell, contexts, words, token_doc_idx, doc_keys in iter_cell_tokens(
        batches, side
    ):
        doc_keys = doc_keys.view(np.uint64)
        doc_salts = (
            mix64(doc_keys[:, 0] ^ doc_keys[:, 1]) % np.uint64(copies.get(cell, 1))
        ).astype(np.int64)
        order = np.argsort(doc_salts[token_doc_idx], kind="stable")
        for token_idx in np.split(
            order, find_run_starts(doc_salts[token_doc_idx[order]])[1:]
        ):
            starts = find_run_starts(token_doc_idx[token_idx])
            doc_idx = token_doc_idx[token_idx[starts]]
            data = compress_arrays(
                *factorise(contexts[token_idx]),
                *factorise(words[token_idx]),
                starts,
                *doc_keys[doc_idx].T,
            )
            yield as_batch(
                Part(
                    cell + int(doc_salts[doc_idx[0]]) * side**2, REQUEST_PART_NAME, data
                )
            )


def _score_requests(
    batches: Iterator[pa.RecordBatch],
    fixed: Hyperparameters,
    sweeps: list[SweepState],
    homes: int,
) -> Iterator[pa.RecordBatch]:
    """Score requests and hash-partition the partial sums, at most one per token, by document into ``homes`` groups."""
    cells = (parts for _, parts in groupby(iter_parts(batches), lambda part: part.key))
    for sums in _batch_partial_sums(
        cell_sums
        for parts in cells
        for cell_sums in _compute_cell_sums(parts, fixed, sweeps)
    ):
        partition_keys = (mix64(sums[0] ^ sums[1]) % np.uint64(homes)).astype(np.int64)
        order = np.lexsort((sums[0], partition_keys))
        for indices in np.split(order, find_run_starts(partition_keys[order])[1:]):
            yield as_batch(
                Part(
                    int(partition_keys[indices[0]]),
                    "sums",
                    compress_arrays(*sums[:, indices]),
                )
            )


def _compute_cell_sums(
    parts: Iterator[Part], fixed: Hyperparameters, sweeps: list[SweepState]
) -> Iterator[np.ndarray]:
    """Load a cell's model shard, then yield an array per request with one column of key and sums per document."""
    data_by_name, cell_model = {}, None
    for part in parts:
        if part.name != REQUEST_PART_NAME:
            data_by_name[part.name] = part.data
            continue
        cell_model = cell_model or _CellModel(data_by_name, fixed, sweeps)
        contexts, context_idx, words, word_idx, starts, *doc_keys = decompress_arrays(
            part.data
        )
        counts, probs = cell_model.predict(contexts, context_idx, words, word_idx)
        base_probs = (counts + BASE_SMOOTHING) / (
            fixed.tokens + BASE_SMOOTHING * (fixed.words + 1)
        )
        terms = (
            (words == BOUNDARY_HASH)[word_idx],
            np.ones(len(word_idx)),
            counts > 0,
            *np.log10([base_probs, probs]) / LOG_UNIT,
        )
        sums = np.add.reduceat(np.array(terms), starts, axis=1)
        yield np.vstack([*doc_keys, np.rint(np.maximum(sums, 0)).astype(np.uint64)])


def _sum_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a group's partial sums from all cells into one row per document."""
    totals_pdf = pd.DataFrame()
    for sums in _batch_partial_sums(
        np.array(decompress_arrays(part.data)) for part in iter_parts(batches)
    ):
        batch_pdf = pd.DataFrame(
            dict(
                zip(
                    [*KEY_COLUMNS, *SUM_COLUMNS],
                    [*sums[:-2].view(np.int64), *sums[-2:] * LOG_UNIT],
                )
            )
        )
        totals_pdf = (
            pd.concat([totals_pdf, batch_pdf])
            .groupby(KEY_COLUMNS, as_index=False, sort=False)
            .sum()
        )
    yield pa.RecordBatch.from_pandas(totals_pdf, preserve_index=False)


def _batch_partial_sums(sums: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_columns = [], 0
    for chunk in sums:
        buffer.append(chunk)
        if (num_columns := num_columns + chunk.shape[1]) >= SUMS_PER_BATCH:
            yield np.hstack(buffer)
            buffer, num_columns = [], 0
    if buffer:
        yield np.hstack(buffer)


class _CellModel:
    """The model shard for one cell. Count arrays are padded with a trailing 0, so index -1 (unknown) returns 0."""

    def __init__(
        self,
        data_by_name: dict[str, bytes],
        fixed: Hyperparameters,
        sweeps: list[SweepState],
    ) -> None:
        def load_arrays(name: str, count: int) -> list[np.ndarray]:
            return (
                decompress_arrays(data_by_name[name])[-count:]
                if name in data_by_name
                else [np.zeros(0, np.int64)] * count
            )

        def pad_counts(counts: np.ndarray) -> np.ndarray:
            return np.append(counts, 0).astype(
                np.min_scalar_type(counts.max(initial=0))
            )

        self.fixed, self.sweeps = fixed, sweeps
        self.contexts, _ = load_arrays("row words", 2)
        self.words, word_counts = load_arrays("column words", 2)
        self.codes, pair_counts = load_arrays("pairs", 2)
        self.word_counts = pad_counts(word_counts)
        self.pair_counts = pad_counts(pair_counts)
        self.seatings = []
        for sample in range(len(sweeps)):
            context_totals, parent_totals = load_arrays(
                f"row restaurants {sample}", 2
            ), load_arrays(f"column dishes {sample}", 2)
            self.seatings.append(
                [
                    pad_counts(counts)
                    for counts in (
                        *load_arrays(f"tables {sample}", 1),
                        *context_totals,
                        *parent_totals,
                    )
                ]
            )

    def predict(
        self,
        contexts: np.ndarray,
        context_idx: np.ndarray,
        words: np.ndarray,
        word_idx: np.ndarray,
    ) -> tuple:
        """Return the training counts of ``words[word_idx]`` and their mean probabilities given ``contexts[context_idx]``."""
        fixed = self.fixed
        context_idx = _find_indices(self.contexts, contexts)[context_idx]
        word_idx = _find_indices(self.words, words)[word_idx]
        codes, code_idx = factorise(
            np.where(
                (context_idx < 0) | (word_idx < 0),
                -1,
                context_idx * len(self.words) + word_idx,
            )
        )
        pair_idx = _find_indices(self.codes, codes)[code_idx]
        predictions = []
        for sweep, (pair_tables, customers, tables, word_customers, word_tables) in zip(
            self.sweeps, self.seatings
        ):
            parent_probs = _predictive_probability(
                word_customers[word_idx]
                - fixed.parent_discount * word_tables[word_idx],
                sweep.parent_customers,
                sweep.parent_strength,
                fixed.parent_discount * sweep.parent_tables,
                1 / (fixed.words + 1),
            )
            discounted_counts = (
                self.pair_counts[pair_idx] - fixed.discount * pair_tables[pair_idx]
            )
            strength = sweep.strengths[seating.size_class(customers[context_idx])]
            predictions.append(
                _predictive_probability(
                    discounted_counts,
                    customers[context_idx],
                    strength,
                    fixed.discount * tables[context_idx],
                    parent_probs,
                )
            )
        return self.word_counts[word_idx], np.mean(
            predictions or [np.ones(len(word_idx))], axis=0
        )


def _predictive_probability(
    discounted_counts: np.ndarray,
    customers: np.ndarray,
    strength: np.ndarray,
    discount_mass: np.ndarray,
    parent_probs: np.ndarray,
) -> np.ndarray:
    """Return the Pitman-Yor predictive probability: discounted counts interpolated with the parent distribution."""
    return (discounted_counts + (strength + discount_mass) * parent_probs) / (
        strength + customers
    )


def _find_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.searchsorted(sorted_values, targets)
    return np.where(sorted_values.take(indices, mode="clip") == targets, indices, -1)
