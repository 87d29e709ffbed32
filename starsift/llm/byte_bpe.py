"""Byte-level BPE with a two-tier lookup.

A regex splits each text into pre-tokens. Those already in the vocabulary are looked up with a minimal perfect hash.
The rest are merged from their bytes, lowest rank first, using a heap over a linked list.
"""

from __future__ import annotations

import base64
import heapq
import struct
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift.llm.arrays import sizes_to_offsets
from starsift.llm.batches import (
    WordCache,
    as_bytes,
    build_binary_array,
    get_binary_buffers,
    concat_by_offsets,
    sliced_udf,
)
from starsift.llm.documents import with_derived_columns, sanitized_text
from starsift.llm.perfect_hash import MinimalPerfectHash

# Pre-tokenisation regex of the public 50k byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. Pre-tokenisation treats them as unassigned to match ``tiktoken``.
NEWER_UNICODE_PATTERN = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd-\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010eee\U00011b0a\U00011db0-\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24"
    "\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U0003fc3f]"
)
UNASSIGNED_CODE_POINT = "\uffff"


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. The file is only needed on the driver."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs_df: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add a ``token_ids`` column with the token ranks of the full ``text``. No special tokens are used.

    Null or empty text yields an empty array. Rows are encoded independently with no shuffle, so ``doc_id`` may be null
    or duplicated. A pre-token of ``n`` bytes takes ``O(n log n)`` time, so long texts without spaces remain efficient.
    """
    encode_udf = sliced_udf(docs_df.sparkSession, Encoder(ranks, pattern), "array<int>")
    return docs_df.withColumn("token_ids", encode_udf(sanitized_text()))


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; null if the array is null or has a null or unknown id."""
    decode_udf = sliced_udf(encoded_df.sparkSession, Decoder(ranks), "binary")
    return encoded_df.withColumn(
        "decoded", decode_udf(col("token_ids").cast("array<int>"))
    )


def round_trip(
    docs_df: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in a single UDF, using one Python worker per task instead of two."""
    encoder = Encoder(ranks, pattern)
    decoder = Decoder(ranks)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["token_ids", "decoded"])

    round_trip_udf = sliced_udf(
        docs_df.sparkSession,
        encode_and_decode,
        "struct<token_ids: array<int>, decoded: binary>",
    )
    return with_derived_columns(
        docs_df,
        round_trip_udf(sanitized_text()),
        lambda result: {name: result[name] for name in ("token_ids", "decoded")},
    )


class Decoder:
    """Decodes an Arrow array of token id lists into bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.unknown = max(tokens_by_rank) + 1
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.unknown + 1)], pa.binary()
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        token_bytes = self.tokens.take(
            np.where((ids < 0) | (ids > self.unknown), self.unknown, ids)
        )
        decoded = concat_by_offsets(
            token_bytes,
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)


class Encoder:
    """Encodes an Arrow array of texts into token id lists, processing each distinct pre-token once."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for each of the 256 bytes."
            )
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        self.merged = WordCache()
        tokens = list(ranks)
        self.perfect_hash = MinimalPerfectHash(tokens)
        slot_order = np.argsort(self.perfect_hash.slots(tokens))
        self.slot_tokens = pa.array(tokens, pa.binary()).take(slot_order)
        self.slot_ranks = np.array(list(ranks.values()), "<i4")[slot_order]

    def __call__(self, texts: pa.Array) -> pa.Array:
        pretokens, offsets = [], [0]
        for text, has_newer_unicode in zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, NEWER_UNICODE_PATTERN).to_pylist(),
        ):
            pretokens += (
                self._split_as_unassigned(text)
                if has_newer_unicode
                else self.pattern.findall(text)
            )
            offsets.append(len(pretokens))
        pretokens = (
            pa.array(pretokens, pa.string()).cast(pa.binary()).dictionary_encode()
        )
        packed_ids = self._packed_ids(pretokens.dictionary).take(pretokens.indices)
        data, byte_offsets = get_binary_buffers(packed_ids)
        return pa.ListArray.from_arrays(byte_offsets[offsets] // 4, data.view("<i4"))

    def _split_as_unassigned(self, text: str) -> list[str]:
        matches = self.pattern.finditer(
            regex.sub(NEWER_UNICODE_PATTERN, UNASSIGNED_CODE_POINT, text)
        )
        return [text[match.start() : match.end()] for match in matches]

    def _packed_ids(self, pretokens: pa.Array) -> pa.Array:
        """Return the token ids of each distinct pre-token, packed as little-endian 32-bit integers."""
        pretoken_bytes = as_bytes(pretokens)
        slots = self.perfect_hash.slots(pretoken_bytes)
        is_miss = pc.not_equal(self.slot_tokens.take(slots), pretokens)
        misses = pretoken_bytes[is_miss.to_numpy(zero_copy_only=False)].tolist()
        merged_ids = self.merged.resolve(
            misses,
            lambda uncached: [
                merge_bytes(pretoken, self.ranks) for pretoken in uncached
            ],
        )
        single_token_ids = build_binary_array(
            self.slot_ranks[slots], np.arange(len(slots) + 1)
        )
        return pc.replace_with_mask(
            single_token_ids, is_miss, pa.array(merged_ids, pa.binary())
        )


def merge_bytes(pretoken: bytes, ranks: Mapping[bytes, int]) -> bytes:
    """Apply BPE merges until none remain, lowest rank first and leftmost on ties, and return the packed token ids.

    Segments form a doubly linked list indexed by start offset. ``ends`` points to the next segment, or is 0 once the
    segment has been merged into its predecessor; ``starts`` points to the previous segment. A heap entry is stale if
    its pair of segments no longer ends at the recorded offset.
    """
    size, get_rank = len(pretoken), ranks.get
    ends = [*range(1, size + 1), 0]
    starts = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(pretoken[pos : pos + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, 0, start
        if start and (rank := get_rank(pretoken[starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, starts[start], end))
        if end < size and (rank := get_rank(pretoken[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    ids = [ranks[pretoken[start:end]] for start, end in enumerate(ends) if end]
    return struct.pack(f"<{len(ids)}i", *ids)
