"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length.

:func:`tokenize_and_chunk` produces chunks, :func:`pack_pieces` assigns them to sequences, and :func:`assemble_sequences`
concatenates their token ids. Token ids are stored as binary strings of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from tokenizers import Tokenizer

from starsift.llm.arrays import sizes_to_offsets, find_run_starts
from starsift.llm.batches import (
    WordCache,
    as_bytes,
    build_binary_array,
    concat_by_offsets,
    sliced_udf,
    split_words,
)
from starsift.llm.bin_packing import NUM_GROUPS, pack_lengths
from starsift.llm.documents import (
    with_derived_columns,
    get_unused_column_name,
    sanitized_text,
)
from starsift.scratch import materialize

MAX_SEQUENCE_LENGTH = 2048
ID_TYPE = np.dtype("<u4")
PIECES_PER_BUCKET = 200_000
WORDS_PER_CALL = 2_000

# Latin letters and the punctuation that may follow them.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x180)))
)
PUNCTUATION_MARKS = ".,;:!?"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | Path,
    max_length: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split it into chunks of ``max_length`` tokens plus a remainder.

    Returns one row per chunk, with a zero-based ``piece``, ``start`` and ``length`` in tokens, and ``ids`` in place of
    ``text``. Null or empty text yields one chunk containing only ``eos_token_id``. Rows are processed independently, so
    document ids may be null or duplicated. ``tokenizer_file`` is a ``tokenizers`` library file, read only on the driver.
    """
    if max_length < 1:
        raise ValueError("A sequence holds at least one token.")
    tokenize_udf = sliced_udf(
        docs.sparkSession,
        TextEncoder(Tokenizer.from_file(str(tokenizer_file))),
        "binary",
    )
    token_ids = concat(
        tokenize_udf(sanitized_text()), lit(np.array(eos_token_id, ID_TYPE).tobytes())
    )
    bytes_per_chunk = max_length * ID_TYPE.itemsize
    chunks = transform(
        sequence(lit(1), octet_length("ids"), lit(bytes_per_chunk)),
        lambda start, index: struct(
            index.alias("piece"), substring("ids", start, bytes_per_chunk).alias("ids")
        ),
    )
    return with_derived_columns(
        docs.withColumn("ids", token_ids).drop("text"),
        explode(chunks),
        lambda chunk: {
            "piece": chunk["piece"],
            "start": chunk["piece"].cast("long") * max_length,
            "length": (octet_length(chunk["ids"]) / ID_TYPE.itemsize).cast("long"),
            "ids": chunk["ids"],
        },
    )


def pack_pieces(
    chunks_df: DataFrame,
    max_length: int = MAX_SEQUENCE_LENGTH,
    num_groups: int = NUM_GROUPS,
    pieces_per_lot: int = PIECES_PER_BUCKET,
) -> DataFrame:
    """Bin-pack chunks by ``length``, adding a ``sequence_id`` and a gapless ``offset`` within that sequence.

    Chunks are hashed into buckets of about ``pieces_per_lot`` rows, so each reflects the corpus's length distribution.
    One task packs each bucket by linear grouping, at a cost of only a few extra sequences per bucket. Duplicate rows
    are treated as separate chunks. Rows whose length is null, below 1 or above ``max_length`` get nulls in both columns.
    """
    row_id_col = get_unused_column_name(chunks_df, "row")
    indexed_df = chunks_df.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    indexed_df = materialize(indexed_df, "pieces")
    num_buckets = 1 + indexed_df.count() // pieces_per_lot

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(row_id_col)
        row_ids = bucket[row_id_col].to_numpy()
        lengths = bucket["length"].to_numpy().astype(np.int64)
        bins = pack_lengths(lengths, max_length, num_groups)
        order = np.lexsort((-lengths, bins))
        bin_starts = find_run_starts(bins[order])
        row_bin_starts = bin_starts.repeat(np.diff(bin_starts, append=len(order)))
        offsets = sizes_to_offsets(lengths[order])[:-1]
        return pa.table(
            {
                row_id_col: row_ids[order],
                "sequence_id": row_ids[order][row_bin_starts],
                "offset": offsets - offsets[row_bin_starts],
            }
        )

    valid_df = indexed_df.filter(col("length").between(1, max_length))
    bucketed_df = valid_df.select(
        row_id_col, "length", pmod(xxhash64(row_id_col), lit(num_buckets)).alias("lot")
    )
    assignments_df = bucketed_df.groupBy("lot").applyInArrow(
        pack_bucket, f"{row_id_col} long, sequence_id long, offset long"
    )
    return indexed_df.join(assignments_df.hint("merge"), row_id_col, "left").drop(
        row_id_col
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, token count, and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    by_sequence = packed_df.dropna(subset="sequence_id").groupBy("sequence_id")
    return by_sequence.agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("length")
    ).select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


class TextEncoder:
    """Encodes an Arrow array of texts as binary-packed token ids.

    A tokenizer that drops whitespace encodes a word the same way in any position, so each distinct word is tokenized
    once. If it is also case-insensitive and splits off punctuation, ``Tent,`` reuses the ids of ``tent``. A probe
    string detects these properties. Other tokenizers fall back to encoding each text in full.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.words = WordCache(600_000)
        probe = " One twö,\t3\n\n(four)  's FIVE... six; Séven: eight!? "
        words = pa.array(probe.split())
        expected_ids = self._encode_text(probe)
        self.drops_white_space = (
            b"".join(self._look_up(words).to_pylist()) == expected_ids
        )
        self.shares_stems = (
            b"".join(self._look_up_by_stem(words).to_pylist()) == expected_ids
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self.drops_white_space:
            return pa.array(map(self._encode_text, texts.to_pylist()), pa.binary())
        words = split_words(texts)
        lookup_fn = self._look_up_by_stem if self.shares_stems else self._look_up
        return concat_by_offsets(
            lookup_fn(words.distinct).take(words.indices), words.offsets
        )

    def _look_up_by_stem(self, words: pa.Array) -> pa.Array:
        suffixes = pc.utf8_ltrim(words, LETTERS)
        is_simple_word = pc.equal(pc.ascii_rtrim(suffixes, PUNCTUATION_MARKS), "")
        stems = pc.if_else(
            is_simple_word,
            pc.ascii_lower(pc.ascii_rtrim(words, PUNCTUATION_MARKS)),
            words,
        )
        return pc.binary_join_element_wise(
            self._look_up(stems),
            self._look_up(pc.if_else(is_simple_word, suffixes, "")),
            b"",
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        words = words.dictionary_encode()
        packed_ids = self.words.resolve(
            as_bytes(words.dictionary).tolist(), self._encode_words
        )
        return pa.array(packed_ids, pa.binary()).take(words.indices)

    def _encode_text(self, text: str) -> bytes:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        packed_ids = []
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = [word.decode() for word in words[start : start + WORDS_PER_CALL]]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            packed_ids += as_bytes(
                build_binary_array(np.array(encoding.ids, ID_TYPE), offsets)
            ).tolist()
        return packed_ids
