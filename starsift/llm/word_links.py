"""Link hashes to their first occurrence in a corpus, at the scale of one hash per word.

A document's number, ``doc``, is its byte offset in the corpus sorted by id. ``doc + position`` is therefore a unique,
ordered global position for each word, and ranges of document numbers form blocks of bounded size.

An occurrence is a row ``(position, reach, doc, hash)``. A link interleaves the first three fields with the same fields
of its source.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, spark_partition_id

from starsift.llm.arrays import sizes_to_offsets, find_run_starts
from starsift.llm.documents import KEY_COLUMNS, key_columns, sanitized_text
from starsift.llm.parcels import (
    GROUP_ROWS,
    SHUFFLE_BLOCK_SCHEMA,
    serialize_blocks,
    deserialize_blocks,
)
from starsift.scratch import materialize

LINK_COLUMNS = 6
POSITION, SOURCE, REACH, SOURCE_REACH, DOC, SOURCE_DOC = range(LINK_COLUMNS)
OWN_SIDE = slice(0, LINK_COLUMNS, 2)
SOURCE_SIDE = slice(1, LINK_COLUMNS, 2)

# A document block holds 8 MB of text. Each range partition reserves 1 TB of offset space.
BLOCK_BITS, RANGE_BITS = 23, 40

# Each pass shuffles one occurrence (about 11 bytes) per this many bytes of text. Small corpora need only one pass.
TEXT_BYTES_PER_ROW = 18
MIN_PASS_ROWS = 1 << 22


class ShuffleCapacity(NamedTuple):
    """The per-pass shuffle budget, which scales with corpus size, and the number of cores available."""

    text_bytes: int
    cores: int

    def passes(self, rows: int) -> int:
        """Return the number of passes needed to shuffle ``rows`` occurrences."""
        return max(
            math.ceil(
                rows
                / max(math.ceil(self.text_bytes / TEXT_BYTES_PER_ROW), MIN_PASS_ROWS)
            ),
            1,
        )


class HashSlice(NamedTuple):
    """The slice of the hash space processed in one pass, and the number of buckets it is partitioned into."""

    number: int
    passes: int
    buckets: int

    def offer(
        self,
        positions: np.ndarray,
        reaches: np.ndarray,
        docs: np.ndarray,
        hashes: np.ndarray,
    ) -> pa.Table:
        """Serialize the occurrences in this hash slice for the shuffle. All must come from one document block.

        To avoid skew from hot keys, only the first occurrence of each hash goes to a bucket. The rest are linked to it
        map-side and keyed by the bitwise complement of their block address.
        """
        selected_idx = np.flatnonzero(hashes % self.passes == self.number)
        occurrences = np.column_stack(
            [column[selected_idx] for column in (positions, reaches, docs, hashes)]
        )
        is_first, links = _link_occurrences(occurrences)
        first_rows = occurrences.compress(is_first, axis=0)
        buckets = (first_rows[:, -1] // self.passes % self.buckets).astype(
            np.min_scalar_type(self.buckets)
        )
        return pa.concat_tables(
            [
                serialize_blocks(buckets, first_rows),
                serialize_blocks(~block_address(links[:, DOC]), links),
            ]
        )


def block_address(docs: np.ndarray) -> np.ndarray:
    """Return the address of each document's block."""
    return docs >> BLOCK_BITS


def number_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate, sort and materialize non-empty documents, adding byte ``size``, ``doc`` and block ``address``."""

    def assign_doc_numbers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        next_offset = 0
        for batch in batches:
            offsets = next_offset + sizes_to_offsets(batch["size"].to_numpy())
            doc_numbers = (batch["range"].to_numpy() << RANGE_BITS) + offsets[:-1]
            next_offset = offsets[-1]
            numbered = batch.drop_columns("range").append_column(
                "doc", pa.array(doc_numbers)
            )
            yield numbered.append_column(
                "address", pa.array(block_address(doc_numbers))
            )

    texts = docs.filter(octet_length("text") > 0).select(
        *key_columns(), sanitized_text().alias("text")
    )
    sorted_texts = (
        texts.repartitionByRange(*KEY_COLUMNS)
        .dropDuplicates(KEY_COLUMNS)
        .sortWithinPartitions(*KEY_COLUMNS)
    )
    with_metadata = sorted_texts.withColumns(
        {"size": octet_length("text"), "range": spark_partition_id().cast("long")}
    )
    schema = "id long, digest long, text string, size int, doc long, address long"
    return materialize(
        with_metadata.mapInArrow(assign_doc_numbers, schema), "numbered-texts"
    )


def link_to_first_occurrence(
    emit_occurrences: Callable[[HashSlice], DataFrame],
    rows: int,
    capacity: ShuffleCapacity,
) -> list[DataFrame]:
    """Link each occurrence to the first one with the same hash, calling ``emit_occurrences`` once per hash slice.

    ``rows`` is the estimated number of occurrences. Each pass materializes a table of shuffle blocks for
    :func:`read_links`, keyed by the document block of the later occurrence.
    """

    def link_bucket(shuffle_blocks: pa.Table) -> pa.Table:
        if shuffle_blocks["address"][0].as_py() < 0:
            return shuffle_blocks.set_column(
                0, "address", pc.bit_wise_not(shuffle_blocks["address"])
            )
        _, links = _link_occurrences(deserialize_blocks(shuffle_blocks, 4))
        return serialize_blocks(block_address(links[:, DOC]), links)

    num_passes = capacity.passes(rows)
    num_buckets = max(math.ceil(rows / num_passes / GROUP_ROWS), 4 * capacity.cores)
    slice_dfs = (
        emit_occurrences(HashSlice(pass_idx, num_passes, num_buckets))
        for pass_idx in range(num_passes)
    )
    return [
        materialize(
            df.groupBy("address").applyInArrow(link_bucket, SHUFFLE_BLOCK_SCHEMA),
            "links",
        )
        for df in slice_dfs
    ]


def read_links(shuffle_blocks: pa.Table) -> np.ndarray:
    """Return a document block's links in order, resolving each source to the first occurrence in the corpus."""
    links = deserialize_blocks(shuffle_blocks, LINK_COLUMNS)
    links = links.take(np.argsort(links[:, DOC] + links[:, POSITION]), axis=0)
    global_positions = links[:, DOC] + links[:, POSITION]
    source_positions = links[:, SOURCE_DOC] + links[:, SOURCE]
    # A source that was first only within its map-side batch has its own link, so follow that extra hop.
    parent_idx = np.minimum(
        np.searchsorted(global_positions, source_positions), len(links) - 1
    )
    indirect_idx = np.flatnonzero(global_positions[parent_idx] == source_positions)
    links[indirect_idx, SOURCE_SIDE] = links[parent_idx[indirect_idx], SOURCE_SIDE]
    return links


def _link_occurrences(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each hash's first occurrence, and a link from every later occurrence to the first."""
    order = np.argsort(occurrences[:, -1])
    sizes = np.diff(find_run_starts(occurrences[order, -1]), append=len(order))
    order = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    starts = sizes_to_offsets(sizes)[:-1]
    global_positions = (occurrences[:, 0] + occurrences[:, 2])[order]
    is_min = global_positions == np.repeat(
        np.minimum.reduceat(global_positions, starts), sizes
    )
    first_idx = np.arange(len(occurrences))
    first_idx[order] = np.repeat(
        np.maximum.reduceat(np.where(is_min, order, -1), starts), sizes
    )

    is_first = first_idx == np.arange(len(occurrences))
    duplicate_idx = np.flatnonzero(~is_first)
    links = np.empty((len(duplicate_idx), LINK_COLUMNS), np.int64)
    links[:, OWN_SIDE], links[:, SOURCE_SIDE] = (
        occurrences[duplicate_idx, :-1],
        occurrences[first_idx[duplicate_idx], :-1],
    )
    return is_first, links
