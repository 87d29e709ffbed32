"""Corpus bigram counts stored as a block matrix.

Words are hash-partitioned into ``side`` buckets. The cell in row ``i`` and column ``j`` holds the bigrams whose first
word is in bucket ``i`` and whose second is in bucket ``j``. Each cell therefore needs statistics for only two buckets
rather than the whole vocabulary, and even the most frequent word is spread over a full row and column, limiting skew.

Blocks are shuffled as *parts*: rows with a cell or bucket ``key``, a ``name``, compressed integer arrays in ``data``,
and optional statistics in ``figures`` that Spark can sum.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, explode, inline, lit, sequence

from starsift.llm.arrays import sizes_to_offsets, find_run_starts
from starsift.llm.batches import hash_strings, iter_slices, hash_words
from starsift.llm.documents import KEY_COLUMNS
from starsift.scratch import drop_materialized, materialize

PARTS_SCHEMA = "key long, name string, data binary, figures array<double>"
TOKENS_PER_BLOCK = 4_500_000
PAIRS_PER_MERGE = 1_000_000

# Sentinel token that ends each text and precedes its first word. Uses the empty string's hash, as no word is empty.
BOUNDARY_HASH = hash_strings([b""])[0]


class Part(NamedTuple):
    """One row of a DataFrame with ``PARTS_SCHEMA``."""

    key: int
    name: str
    data: bytes | None = None
    figures: list[float] | None = None


class BigramCounts(NamedTuple):
    """Sparse bigram counts. Each bigram's code is ``context_index * len(words) + word_index``."""

    contexts: np.ndarray
    words: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    def recoded(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the bigram codes reindexed against sorted supersets of the contexts and words."""
        context_idx, word_idx = np.divmod(self.codes, len(self.words))
        return (
            np.searchsorted(contexts, self.contexts)[context_idx] * len(words)
            + np.searchsorted(words, self.words)[word_idx]
        )


class CorpusCounts(NamedTuple):
    """Corpus counts: a ``words`` part per bucket, a ``pairs`` part per cell, and their summary statistics.

    Each part's ``figures`` hold its total count, number of distinct entries, and numbers of entries seen exactly once
    and twice. ``word_figures`` and ``pair_figures`` sum these across parts.
    """

    side: int
    vocabulary: DataFrame
    cells: DataFrame
    word_figures: list[int]
    pair_figures: list[int]


def compress_arrays(*arrays: np.ndarray) -> bytes:
    """Compress non-negative integer arrays one byte plane at a time, delta-encoding ascending arrays first."""
    buffer = io.BytesIO()
    for values in arrays:
        is_sorted = bool((values[1:] >= values[:-1]).all())
        is_hash = values.dtype == np.uint64
        values = np.diff(values, prepend=values.dtype.type(0)) if is_sorted else values
        width = np.min_scalar_type(values.max(initial=0)).itemsize
        buffer.write(struct.pack("<??B", is_sorted, is_hash, width))
        for plane in values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T:
            compressed = zstandard.compress(plane.tobytes(), 1)
            buffer.write(struct.pack("<I", len(compressed)) + compressed)
    return buffer.getvalue()


def decompress_arrays(data: bytes) -> list[np.ndarray]:
    """Decompress the output of :func:`compress_arrays`, returning hashes as uint64 and all other arrays as int64."""
    buffer, arrays = io.BytesIO(data), []
    while header := buffer.read(3):
        is_sorted, is_hash, width = struct.unpack("<??B", header)
        planes = [
            zstandard.decompress(buffer.read(*struct.unpack("<I", buffer.read(4))))
            for _ in range(width)
        ]
        raw_values = np.stack(
            [np.frombuffer(plane, np.uint8) for plane in planes], axis=1
        ).view(f"<u{width}")
        values = raw_values.ravel().astype(np.uint64 if is_hash else np.int64)
        arrays.append(values.cumsum(out=values) if is_sorted else values)
    return arrays


def as_batch(part: Part) -> pa.RecordBatch:
    """Convert a part to a single-row Arrow batch."""
    types = pa.int64(), pa.string(), pa.binary(), pa.list_(pa.float64())
    return pa.record_batch(
        [pa.array([value], dtype) for value, dtype in zip(part, types)], Part._fields
    )


def iter_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[Part]:
    """Yield parts from Arrow batches, one row at a time."""
    return (
        Part(**batch.slice(row, 1).to_pylist()[0])
        for batch in batches
        for row in range(len(batch))
    )


def map_parts_by_key(
    parts_df: DataFrame, func: Callable[[int, Iterator[Part]], Iterable[Part]]
) -> DataFrame:
    """Group parts by key and flat-map ``func`` over each key and an iterator of its parts."""

    def apply(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from map(as_batch, func(key[0].as_py(), iter_parts(batches)))

    return parts_df.groupBy("key").applyInArrow(apply, PARTS_SCHEMA)


def replicate_to_cells(bucket_parts_df: DataFrame, side: int) -> DataFrame:
    """Replicate each bucket's parts to the cells in its row and column, named ``row ...`` and ``column ...``."""
    bucket = col("key")
    other_bucket = col("other")
    replicated_df = bucket_parts_df.withColumn(
        "other", explode(sequence(lit(0), lit(side - 1)))
    )
    targets = [
        F.struct(key.alias("key"), concat_ws(" ", lit(axis), "name").alias("name"))
        for axis, key in (
            ("row", bucket * side + other_bucket),
            ("column", other_bucket * side + bucket),
        )
    ]
    return replicated_df.select(
        inline(array(*targets)),
        "data",
        lit(None).cast("array<double>").alias("figures"),
    )


def iter_cell_tokens(batches: Iterable[pa.RecordBatch], side: int) -> Iterator[tuple]:
    """Yield ``(cell, context hashes, word hashes, document indices, document keys)`` per cell for each text block."""
    tokens = bytearray()
    buckets = []
    lengths = []
    keys = []
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )
    for chunk in chain(chunks, [None]):
        if chunk is not None:
            words, offsets = hash_words(chunk["text"])
            delimited = np.insert(words, offsets[1:], BOUNDARY_HASH)
            tokens += delimited.data
            buckets.append(
                (delimited // ((2**64 - 1) // side) % side).astype(
                    np.min_scalar_type(side * side)
                )
            )
            lengths.append(np.diff(offsets) + 1)
            keys.append(
                np.stack([chunk[name].to_numpy() for name in KEY_COLUMNS], axis=1)
            )
        if tokens and (chunk is None or sum(map(len, buckets)) >= TOKENS_PER_BLOCK):
            block = np.frombuffer(tokens, np.uint64), *map(
                np.concatenate, (buckets, lengths, keys)
            )
            yield from _split_block(*block, side)
            block = None
            tokens = bytearray()
            buckets = []
            lengths = []
            keys = []


def factorise(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input hash into them."""
    return np.unique(hashes, return_inverse=True)


def count_bigrams(texts_df: DataFrame, side: int) -> CorpusCounts:
    """Count the words and bigrams in ``(id, digest, text)`` rows, with map-side aggregation before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, contexts, words, *_ in iter_cell_tokens(batches, side):
            (contexts, context_idx), (words, word_idx) = map(
                factorise, (contexts, words)
            )
            codes, counts = np.unique(
                context_idx * len(words) + word_idx, return_counts=True
            )
            yield as_batch(
                Part(cell, "pairs", compress_arrays(contexts, words, codes, counts))
            )

    def merge_cell(cell: int, parts: Iterator[Part]) -> Iterator[Part]:
        bigrams = _merge_stream(parts)
        yield Part(cell, "pairs", compress_arrays(*bigrams))
        # Store word counts as bigrams with a single dummy context so that the same merge logic can sum them.
        counts = np.bincount(bigrams.codes % len(bigrams.words), bigrams.counts).astype(
            np.int64
        )
        yield Part(
            cell % side,
            "words",
            compress_arrays(
                np.array([BOUNDARY_HASH]), bigrams.words, np.arange(len(counts)), counts
            ),
        )

    def merge_bucket(bucket: int, parts: Iterator[Part]) -> Iterator[Part]:
        _, words, _, counts = _merge_stream(parts)
        yield Part(
            bucket,
            "words",
            compress_arrays(words, counts),
            _compute_count_stats(counts),
        )

    def reindex_cell(cell: int, parts: Iterator[Part]) -> Iterator[Part]:
        arrays_by_name = {part.name: decompress_arrays(part.data) for part in parts}
        if "pairs" in arrays_by_name:
            bigrams = BigramCounts(*arrays_by_name["pairs"])
            contexts = arrays_by_name["row words"][0]
            words = arrays_by_name["column words"][0]
            shape = np.array([len(contexts), len(words)])
            yield Part(
                cell,
                "pairs",
                compress_arrays(
                    shape, bigrams.recoded(contexts, words), bigrams.counts
                ),
                _compute_count_stats(bigrams.counts),
            )

    merged_df = materialize(
        map_parts_by_key(
            texts_df.mapInArrow(count_partition, PARTS_SCHEMA), merge_cell
        ),
        "pair-counts",
    )
    vocabulary_df = materialize(
        map_parts_by_key(merged_df.filter(col("name") == "words"), merge_bucket),
        "vocabulary",
    )
    bigrams_df = merged_df.filter(col("name") == "pairs")
    cells_df = materialize(
        map_parts_by_key(
            bigrams_df.union(replicate_to_cells(vocabulary_df, side)), reindex_cell
        ),
        "pair-cells",
    )
    drop_materialized(merged_df)
    return CorpusCounts(
        side,
        vocabulary_df,
        cells_df,
        _sum_count_stats(vocabulary_df),
        _sum_count_stats(cells_df),
    )


def _split_block(
    tokens: np.ndarray,
    buckets: np.ndarray,
    lengths: np.ndarray,
    keys: np.ndarray,
    side: int,
) -> Iterator[tuple]:
    # Every text ends with the boundary token, so a token's context is always the previous token, with wraparound.
    cells = np.roll(buckets, 1) * side + buckets
    doc_ends = sizes_to_offsets(lengths)[1:]
    order = np.argsort(cells, kind="stable")
    for start, stop in pairwise([*find_run_starts(cells[order]), len(order)]):
        positions = order[start:stop]
        doc_indices = np.searchsorted(doc_ends, positions, "right")
        yield int(cells[positions[0]]), tokens[positions - 1], tokens[
            positions
        ], doc_indices, keys


def _merge_stream(parts: Iterator[Part]) -> BigramCounts:
    """Merge compressed counts incrementally, so memory scales with distinct bigrams rather than the number of parts."""
    partial_counts, num_pending = [], 0
    for part in parts:
        partial_counts.append(BigramCounts(*decompress_arrays(part.data)))
        num_pending += len(partial_counts[-1].codes)
        if num_pending >= PAIRS_PER_MERGE:
            partial_counts = [_merge_bigram_counts(partial_counts)]
            num_pending = 0
    return _merge_bigram_counts(partial_counts)


def _merge_bigram_counts(partial_counts: list[BigramCounts]) -> BigramCounts:
    contexts, words = (
        _sorted_union([bigrams[field] for bigrams in partial_counts])
        for field in (0, 1)
    )
    codes = [bigrams.recoded(contexts, words) for bigrams in partial_counts]
    distinct_codes = _sorted_union(codes)
    counts = np.zeros(len(distinct_codes), np.int64)
    for partial_codes, bigrams in zip(codes, partial_counts):
        counts[np.searchsorted(distinct_codes, partial_codes)] += bigrams.counts
    return BigramCounts(contexts, words, distinct_codes, counts)


def _sorted_union(arrays: list[np.ndarray]) -> np.ndarray:
    values = np.concatenate(arrays)
    values.sort()
    return values[find_run_starts(values)]


def _compute_count_stats(counts: np.ndarray) -> list[float]:
    return [
        float(stat)
        for stat in (
            counts.sum(),
            len(counts),
            (counts == 1).sum(),
            (counts == 2).sum(),
        )
    ]


def _sum_count_stats(parts_df: DataFrame) -> list[int]:
    return [
        int(total or 0)
        for total in parts_df.agg(
            *(F.sum(col("figures")[index]) for index in range(4))
        ).first()
    ]
