"""Utilities for processing Arrow text batches in slices, so that task memory does not grow with the batch size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.llm.arrays import split_by_weight, sizes_to_offsets

SLICE_BYTES = 2 << 20
ROWS_PER_BATCH = 500


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``limit`` text bytes or list elements, without splitting any value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return (
        slice(start, stop)
        for start, stop in split_by_weight(
            length_func(values).fill_null(0).to_numpy(), limit
        )
    )


def sliced_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each slice of a batch.

    ``func`` and any model it references must be of bounded size. It is broadcast, so each Python worker deserialises
    it once and reuses its caches across tasks.
    """
    broadcast_func = spark.sparkContext.broadcast(_PickleByValue(func))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield broadcast_func.value(batch[row_slice])

    return arrow_udf(apply, return_type)


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows. Intended for logic on aggregated rows that array operations cannot express."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                output_rows = [
                    result
                    for row in batch.slice(start, ROWS_PER_BATCH).to_pylist()
                    for result in func(row)
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(apply, schema)


class _PickleByValue:
    """Wrapper that serialises a value with cloudpickle, since broadcasts otherwise pickle code by reference."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``distinct[indices[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    offsets = sizes_to_offsets(pc.list_value_length(tokens).to_numpy())
    # Arrow emits an empty token for leading or trailing whitespace.
    empty_positions = np.flatnonzero(indices == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(indices, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert Arrow strings to Python bytes. Several times faster than ``to_pylist``."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of hashes of the ASCII-lowercased words, and each text's offsets into it."""
    words = split_words(pc.ascii_lower(texts))
    return hash_strings(as_bytes(words.distinct))[words.indices], words.offsets


def concat_by_offsets(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary ``strings`` between consecutive offsets."""
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), strings), b""
    )


def get_binary_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of an array of non-null strings."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the elements of ``data`` between consecutive offsets."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class WordCache:
    """Caches an expensive per-word function for the first ``capacity`` words seen, which include the common ones."""

    def __init__(self, capacity: int = 400_000) -> None:
        self.capacity = capacity
        self.known: dict[bytes, bytes] = {}

    def resolve(
        self, words: Sequence[bytes], compute: Callable[[list[bytes]], Sequence[bytes]]
    ) -> list[bytes]:
        """Return the result for each of the distinct ``words``, calling ``compute`` only on cache misses."""
        results = list(map(self.known.get, words))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        uncached_words = [words[index] for index in miss_indices]
        computed = compute(uncached_words) if uncached_words else []
        for index, result in zip(miss_indices, computed):
            results[index] = result
        self.known.update(
            zip(uncached_words[: self.capacity - len(self.known)], computed)
        )
        return results
