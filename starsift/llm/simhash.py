"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from starsift.llm.batches import as_bytes, sliced_udf
from starsift.llm.documents import (
    join_results,
    filter_by_keys,
    key_columns,
    sanitized_text,
)
from starsift.llm.groups import label_groups
from starsift.llm.vantage_trees import link_within_radius
from starsift.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
VOTE_BATCH_SIZE = 50_000


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add each document's ``fingerprint``, the ``component_id`` of its duplicate group, and a ``kept`` flag.

    Two documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``; this
    search is exact. Each connected component is a group, identified by its minimum id. Its earliest document is kept.

    All rows are returned. Null texts and texts without words get fingerprint zero and are linked like any other. A
    group with only null ids has a null ``component_id``. Rows with the same id and text get the same result.
    """
    return join_results(
        docs,
        _find_duplicate_groups(docs, shingle_words, max_distance),
        lambda result: {
            "fingerprint": result["node"],
            "component_id": result["component_id"],
            "kept": result["kept"],
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return exactly one row per :func:`near_duplicates` group: its earliest document, unchanged."""
    return filter_by_keys(
        docs, _find_duplicate_groups(docs, shingle_words, max_distance).filter("kept")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as a signed integer, by strict bitwise majority vote over the word shingles' XXH64 hashes.

    ASCII letters are lowercased. Every occurrence of a shingle is counted, and a text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Assign each distinct document to a duplicate group. Fingerprints are deduplicated before the search."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    simhash_udf = sliced_udf(
        docs.sparkSession, partial(_fingerprints, shingle_words=shingle_words), "long"
    )
    members = materialize(
        docs.select(
            *key_columns(), simhash_udf(sanitized_text()).alias("node")
        ).distinct(),
        "fingerprints",
    )
    distinct_fingerprints = materialize(
        members.select("node").distinct(), "distinct-fingerprints"
    )
    return label_groups(
        members, link_within_radius(distinct_fingerprints, max_distance)
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in as_bytes(texts)], pa.int64()
    )
