"""Remove passages that exactly or approximately duplicate an earlier document, using seed-chain-align.

1. Select seeds: the minimizers of the word k-mers in each window. By default, every word 4-gram is a seed.
2. Join each seed to its first occurrence to produce anchors. This avoids an all-pairs join on common passages.
3. Chain the anchors of each document pair in order, with gap penalties.
4. Fetch the words around each chain from both documents, as two-byte codes, and align them. Most chains are a single
   spurious anchor; these skip the fetch if their flanking words rule out a match. Periodic text produces one chain
   per period; these share their excerpts, and their passages are merged within the task.
5. Retry anchors that are not in any passage, as the first occurrence may not be their best match. Match every n-gram
   of ``min_words`` words around them exactly. Also join them to each other, then chain and align them again.

Seeds and anchors are packed into shuffle blocks and shuffled in multiple passes. Each materialized table is dropped
after its last use.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    nullif,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from starsift.llm.arrays import expand_ranges, mix64, sizes_to_offsets, find_run_starts
from starsift.llm.batches import (
    build_binary_array,
    get_binary_buffers,
    flat_map_rows,
    sliced_udf,
    iter_slices,
    hash_words,
)
from starsift.llm.chaining import (
    FLANK_WORDS,
    MAX_GAP,
    Alignment,
    Anchor,
    align,
    extract_chains,
    merge_anchor_rows,
    may_cross,
)
from starsift.llm.documents import (
    KEY_COLUMNS,
    NULL_ID_SENTINEL,
    join_results,
    sanitized_text,
    remove_ranges,
)
from starsift.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    count_rows,
    cogroup_blocks,
    serialize_blocks,
    deserialize_blocks,
)
from starsift.llm.word_links import (
    DOC,
    LINK_COLUMNS,
    OWN_SIDE,
    POSITION,
    SOURCE,
    SOURCE_DOC,
    SOURCE_SIDE,
    ShuffleCapacity,
    HashSlice,
    block_address,
    link_to_first_occurrence,
    number_documents,
    read_links,
)
from starsift.operators.joins import lookup_join
from starsift.scratch import drop_materialized, materialize, prompt_shuffle_cleanup

WORD_CODE_DTYPE = np.dtype("<u2")
RUN_HASH_MULTIPLIER = np.uint64(0x100000001B3)

# Estimates used only to size passes and buckets. A probe is a single anchor plus its flanks, sized here in seeds.
AVG_WORD_BYTES = 6
SEEDS_PER_PROBE = 3

# Number of 64-bit columns needed to hold both flanks of an anchor, at one byte per word.
FLANK_COLUMNS = -(-2 * FLANK_WORDS // 8)

PASSAGES_TYPE = "array<struct<first_word: int, last_word: int, source_doc_id: long, identity: double>>"
EXCERPT_TYPE = "struct<doc: long, start: int, codes: binary>"
CHAINS_SCHEMA = f"chain long, anchors binary, sizes binary, held {EXCERPT_TYPE}, doc long, start int, stop int"

# A span merges overlapping alignments to one source. ``longest`` (a length) and ``identity`` describe the longest one.
SPANS_SCHEMA = (
    "doc long, start int, stop int, source_doc long, longest int, identity double"
)

# An alignment and the positions of the chain anchors it contains.
AnchoredAlignment = tuple[Alignment, list[int]]


class DedupSettings(NamedTuple):
    """Match thresholds and seed density for passage deduplication.

    A passage must have at least ``min_words`` words, with at least a ``min_identity`` fraction unedited. One seed is
    selected from every ``window`` consecutive k-mers of ``seed_words`` words.

    The defaults guarantee that a passage shares a seed with its source: in 50 words, 10 edits split the other 40 into
    at most 11 runs, so one has at least 4 words. Longer or sparser seeds are cheaper but miss evenly edited passages.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 4
    window: int = 1


class Block(NamedTuple):
    """Word codes of a document block. ``docs`` is sorted; ``codes[offsets[i]:offsets[i + 1]]`` encodes ``docs[i]``."""

    docs: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, coded: pa.Table) -> Block:
        """Build a block from a table with ``doc`` and ``codes`` columns."""
        coded = coded.sort_by("doc")
        content, offsets = get_binary_buffers(coded["codes"].combine_chunks())
        return cls(
            coded["doc"].to_numpy(),
            content.view(WORD_CODE_DTYPE),
            offsets.astype(np.int64) // WORD_CODE_DTYPE.itemsize,
        )

    def excerpts(
        self, docs: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> pa.Array:
        """Return ``(doc, start, codes)`` for each word range, clipped to the end of its document."""
        doc_idx = self.docs.searchsorted(docs)
        lows = self.offsets[doc_idx] + starts
        highs = np.minimum(self.offsets[doc_idx] + stops, self.offsets[doc_idx + 1])
        codes = pa.array(
            [self.codes[low:high].tobytes() for low, high in zip(lows, highs)],
            pa.binary(),
        )
        return pa.StructArray.from_arrays(
            [pa.array(docs), pa.array(starts), codes], ["doc", "start", "codes"]
        )

    def flanks(
        self, docs: np.ndarray, positions: np.ndarray, seed_words: int
    ) -> np.ndarray:
        """Return one row per seed, at one byte per word: the preceding words in reverse, then the following words."""
        padded = np.pad(self.codes.astype(np.uint8), FLANK_WORDS)
        windows = sliding_window_view(padded, FLANK_WORDS)
        seed_idx = self.offsets[self.docs.searchsorted(docs)] + positions
        return np.hstack(
            [windows[seed_idx, ::-1], windows[seed_idx + FLANK_WORDS + seed_words]]
        )


def remove_repeated_passages(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Remove passages from ``text`` that also appear in an earlier document, keeping the first occurrence.

    Matching ignores ASCII case and differences in whitespace. No sequence of ``min_words`` words is left intact in two
    documents. Approximate matches are measured after trimming their edited ends. A passage is aligned with the first
    occurrence of each of its seeds, then with the next occurrence outside any passage, so it is missed if both are
    only partial matches for every seed. Repeats within a document are kept.

    Adds ``n_removed_words`` and ``removed_passages``. Each passage has its zero-based first and last word, the
    ``source_doc_id`` it duplicates, and its ``identity`` with that source.

    All rows are returned: null text stays null, and text with all its words removed becomes empty. Rows with the same
    id and text get the same result. Texts are searched in full, regardless of length.
    """
    if (
        min(settings.seed_words, settings.window) < 1
        or settings.seed_words + settings.window - 1 > settings.min_words
    ):
        raise ValueError("A window of seeds must fit into the shortest passage.")
    with prompt_shuffle_cleanup(docs.sparkSession):
        passages = _find_duplicate_passages(docs, settings)
    return join_results(docs, passages, _remove_passages)


def _find_duplicate_passages(docs: DataFrame, settings: DedupSettings) -> DataFrame:
    """Return a materialized table of duplicate ``passages``, with one row per affected document."""
    spark = docs.sparkSession
    texts = number_documents(docs)
    capacity = ShuffleCapacity(
        texts.agg(F.sum("size")).first()[0] or 0, spark.sparkContext.defaultParallelism
    )

    def emit_seeds(share: HashSlice) -> DataFrame:
        return texts.select("doc", "text").mapInArrow(
            partial(_emit_seed_batches, share=share, settings=settings),
            SHUFFLE_BLOCK_SCHEMA,
        )

    links = link_to_first_occurrence(
        emit_seeds, capacity.text_bytes // AVG_WORD_BYTES, capacity
    )
    encode_udf = sliced_udf(spark, _encode_words, "binary")
    coded = materialize(
        texts.select(*KEY_COLUMNS, "doc", "address", encode_udf("text").alias("codes")),
        "word-codes",
    )
    drop_materialized(texts)

    word_codes = coded.drop(*KEY_COLUMNS)
    aligned_spans = _align_links(_union(links), word_codes, capacity, settings)
    by_block = (
        _union(links)
        .groupBy("address")
        .cogroup(_union(aligned_spans).groupBy("address"))
    )
    unaligned_seeds = materialize(
        by_block.applyInArrow(_emit_unaligned_seeds, SHUFFLE_BLOCK_SCHEMA),
        "loose-seeds",
    )
    exact_spans = _find_exact_repeats(unaligned_seeds, word_codes, capacity, settings)
    drop_materialized(unaligned_seeds)

    def emit_uncovered_seeds(share: HashSlice) -> DataFrame:
        return by_block.applyInArrow(
            lambda parcels, spans: share.offer(*_find_uncovered_seeds(parcels, spans)),
            SHUFFLE_BLOCK_SCHEMA,
        )

    retry_links = link_to_first_occurrence(
        emit_uncovered_seeds, count_rows(_union(links)), capacity
    )
    drop_materialized(*links)
    span_tables = [
        *aligned_spans,
        exact_spans,
        *_align_links(_union(retry_links), word_codes, capacity, settings),
    ]
    drop_materialized(*retry_links)

    spans = _union([table.select(*exact_spans.columns) for table in span_tables])
    sources = coded.select(col("doc").alias("source_doc"), col("id").alias("source_id"))
    keyed_spans = lookup_join(spans, sources, "source_doc", ["doc", "start"]).join(
        coded.select("doc", *KEY_COLUMNS).hint("merge"), "doc"
    )
    passages = materialize(_merge_overlapping_spans(keyed_spans), "passages")
    drop_materialized(coded, *span_tables)
    return passages


def _union(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), tables)


def _emit_seed_batches(
    batches: Iterator[pa.RecordBatch], share: HashSlice, settings: DedupSettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in pairwise(
            [
                *find_run_starts(block_address(batch["doc"].to_numpy())).tolist(),
                len(batch),
            ]
        ):
            if seeds := list(_extract_seeds(batch[start:stop], settings)):
                yield from share.offer(*map(np.concatenate, zip(*seeds))).to_batches()


def _extract_seeds(
    texts: pa.RecordBatch, settings: DedupSettings
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each text's k-mer minimizers. Consecutive identical seeds, as in periodic text, are emitted once."""
    for chunk in (texts[rows] for rows in iter_slices(texts["text"])):
        word_hashes, offsets = hash_words(chunk["text"])
        window_words = settings.seed_words + settings.window - 1
        doc_idx, seed_idx = expand_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - window_words + 1, 0)
        )
        if not len(seed_idx):
            continue
        kmers = np.zeros(len(word_hashes) - settings.seed_words + 1, np.uint64)
        for shift in range(settings.seed_words):
            kmers = (
                kmers * RUN_HASH_MULTIPLIER + word_hashes[shift : shift + len(kmers)]
            )
        kmers = mix64(kmers)

        if settings.window > 1:
            seed_idx = _minimizer_indices(kmers, settings.window)[seed_idx]
        hashes = kmers[seed_idx].view(np.int64)
        run_starts = np.flatnonzero(
            np.append(True, (hashes[1:] != hashes[:-1]) | (doc_idx[1:] != doc_idx[:-1]))
        )
        starts = seed_idx[run_starts]
        ends = seed_idx[np.append(run_starts[1:], len(seed_idx)) - 1]
        doc_idx = doc_idx[run_starts]
        yield starts - offsets[doc_idx], ends - starts, chunk["doc"].to_numpy()[
            doc_idx
        ], hashes[run_starts]


def _minimizer_indices(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def _align_links(
    links: DataFrame,
    word_codes: DataFrame,
    capacity: ShuffleCapacity,
    settings: DedupSettings,
) -> list[DataFrame]:
    """Chain and align links, a subset of blocks per pass. Each pass materializes its spans and ``placed`` anchors."""
    num_passes = capacity.passes(SEEDS_PER_PROBE * count_rows(links))
    span_tables = []
    for pass_idx in range(num_passes):
        in_pass = pmod(xxhash64("address"), lit(num_passes)) == pass_idx
        by_block = (
            links.filter(in_pass)
            .groupBy("address")
            .cogroup(word_codes.filter(in_pass).groupBy("address"))
        )
        chained = by_block.applyInArrow(
            lambda parcels, coded: _chain_anchors(parcels, coded, settings),
            f"{SHUFFLE_BLOCK_SCHEMA}, {CHAINS_SCHEMA}",
        )
        chained = materialize(chained, "chains")
        probes = chained.filter(col("chain").isNull()).select(
            "address", "rows", "payload"
        )
        single_anchors = materialize(
            cogroup_blocks(
                probes,
                word_codes,
                partial(_filter_single_anchors, settings=settings),
                CHAINS_SCHEMA,
            ),
            "lone-anchors",
        )
        candidates = (
            chained.filter(col("chain").isNotNull())
            .select(*single_anchors.columns)
            .union(single_anchors)
        )
        extract_spans = partial(_extract_spans, settings=settings)
        schema = f"{SPANS_SCHEMA}, address long, placed binary"
        span_tables.append(
            materialize(
                flat_map_rows(
                    _with_excerpts(candidates, word_codes), extract_spans, schema
                ),
                "alignments",
            )
        )
        drop_materialized(chained, single_anchors)
    return span_tables


def _chain_anchors(
    parcels: pa.Table, coded: pa.Table, settings: DedupSettings
) -> pa.Table:
    """Return a block's multi-anchor chains, plus a probe for each single anchor, keyed by its source's block."""
    anchors = merge_anchor_rows(read_links(parcels))
    anchors = anchors[anchors[:, DOC] != anchors[:, SOURCE_DOC]]
    # Each position has at most one anchor, so the anchors per pair are bounded by the later document's word count.
    anchors = anchors[np.lexsort((anchors[:, SOURCE_DOC], anchors[:, DOC]))]
    starts = np.flatnonzero(np.diff(anchors[:, DOC:], axis=0, prepend=-1).any(axis=1))
    counts = np.diff(starts, append=len(anchors))
    chained_idx = []
    sizes = []
    for start, count in zip(starts[counts > 1].tolist(), counts[counts > 1].tolist()):
        row_by_anchor = {
            Anchor(*anchor): row
            for row, anchor in enumerate(
                anchors[start : start + count, :DOC].tolist(), start
            )
        }
        for chain in extract_chains(list(row_by_anchor)):
            if len(chain) > 1:
                chained_idx += map(row_by_anchor.get, chain)
                sizes.append(len(chain))

    block = Block.of(coded)
    single_anchors = np.delete(anchors, chained_idx, axis=0)
    flanks = np.zeros((len(single_anchors), 8 * FLANK_COLUMNS), np.uint8)
    flanks[:, : 2 * FLANK_WORDS] = block.flanks(
        single_anchors[:, DOC], single_anchors[:, POSITION], settings.seed_words
    )
    probes = serialize_blocks(
        block_address(single_anchors[:, SOURCE_DOC]),
        np.hstack([single_anchors, flanks.view(np.int64)]),
    )
    chain_rows = _build_chain_rows(
        anchors[chained_idx], np.array(sizes, np.int64), block, POSITION, settings
    )
    return pa.concat_tables([probes, chain_rows], promote_options="default")


def _filter_single_anchors(
    parcels: pa.Table, coded: pa.Table, settings: DedupSettings
) -> pa.Table:
    """Build chains for the single anchors of a source block, dropping those that cannot extend into a passage."""
    probes = deserialize_blocks(parcels, LINK_COLUMNS + FLANK_COLUMNS)
    block = Block.of(coded)
    anchors = probes[:, :LINK_COLUMNS]
    if settings.seed_words + 2 * (FLANK_WORDS - 1) < settings.min_words:
        doc_flanks = probes[:, LINK_COLUMNS:].view(np.uint8)[:, : 2 * FLANK_WORDS]
        source_flanks = block.flanks(
            anchors[:, SOURCE_DOC], anchors[:, SOURCE], settings.seed_words
        )
        may_extend_left, may_extend_right = map(
            may_cross, np.hsplit(doc_flanks, 2), np.hsplit(source_flanks, 2)
        )
        anchors = anchors[may_extend_left | may_extend_right]
    return _build_chain_rows(
        anchors, np.ones(len(anchors), np.int64), block, SOURCE, settings
    )


def _alignment_margin(settings: DedupSettings) -> int:
    """Return the number of context words to include on each side of a chain when aligning it."""
    return max(MAX_GAP, settings.min_words)


def _build_chain_rows(
    anchors: np.ndarray,
    sizes: np.ndarray,
    block: Block,
    side: int,
    settings: DedupSettings,
) -> pa.Table:
    """Build rows for chains of ``sizes`` anchors, with this block's excerpt for ``side`` and the other side's range.

    Chains from one document that start at the same source word share a row if their excerpts overlap.
    """
    margin = _alignment_margin(settings)
    chain_offsets = sizes_to_offsets(sizes)[:-1]
    sort_keys = anchors[chain_offsets][:, [POSITION, SOURCE, SOURCE_DOC, DOC]]
    order = np.lexsort(sort_keys.T)
    deltas = np.diff(sort_keys[order], axis=0, prepend=-1)
    bounds = np.append(
        np.flatnonzero((deltas[:, 0] >= 2 * margin) | deltas[:, 1:].any(axis=1)),
        len(sizes),
    )
    anchors = anchors[expand_ranges(chain_offsets[order], sizes[order])[1]]
    sizes = sizes[order]

    offsets = sizes_to_offsets(sizes)[bounds]
    first_anchors = anchors[offsets[:-1]]
    coords = anchors[:, :DOC].astype(np.int32)
    starts = np.maximum(coords[offsets[:-1], :2] - margin, 0)
    stops = np.maximum.reduceat(coords[:, :2] + coords[:, 2:], offsets[:-1]) + margin
    coords[:, :2] -= np.repeat(starts, np.diff(offsets), axis=0)
    ranges = {"doc": first_anchors[:, DOC:], "start": starts, "stop": stops}
    return pa.table(
        {
            "chain": first_anchors[:, DOC] + first_anchors[:, POSITION],
            "anchors": build_binary_array(coords.ravel(), offsets * coords.shape[1]),
            "sizes": build_binary_array(sizes.astype(np.int32), bounds),
            "held": block.excerpts(*(values[:, side] for values in ranges.values())),
            **{name: values[:, 1 - side] for name, values in ranges.items()},
        }
    )


def _with_excerpts(chains: DataFrame, word_codes: DataFrame) -> DataFrame:
    """Join chain rows to the word codes, adding the ``fetched`` excerpt alongside the existing ``held`` one."""
    start = col("start") * WORD_CODE_DTYPE.itemsize
    stop = col("stop") * WORD_CODE_DTYPE.itemsize
    excerpt = struct(
        "doc", "start", substring("codes", start + 1, stop - start).alias("codes")
    )
    joined = lookup_join(chains, word_codes.select("doc", "codes"), "doc", ["chain"])
    return joined.select("anchors", "sizes", "held", excerpt.alias("fetched"))


def _encode_words(texts: pa.Array) -> pa.Array:
    hashes, offsets = hash_words(texts)
    return build_binary_array(hashes.astype(WORD_CODE_DTYPE), offsets)


def _extract_spans(row: dict, settings: DedupSettings) -> Iterator[tuple]:
    """Align a row's chains and yield each span with its block address and the global positions of its anchors."""
    excerpts = doc_excerpt, source_excerpt = sorted(
        (row["held"], row["fetched"]), key=lambda side: -side["doc"]
    )
    anchors = iter(np.frombuffer(row["anchors"], np.int32).reshape(-1, 4).tolist())
    chains = (
        list(islice(anchors, size))
        for size in np.frombuffer(row["sizes"], np.int32).tolist()
    )
    word_codes = [np.frombuffer(side["codes"], WORD_CODE_DTYPE) for side in excerpts]
    doc = doc_excerpt["doc"]
    offset = doc_excerpt["start"]
    for group in _group_overlapping(_align_chains(chains, *word_codes, settings)):
        alignments, position_lists = zip(*group)
        start = offset + alignments[0].start
        stop = offset + max(alignment.stop for alignment in alignments)
        low, high, identity = min(
            alignments, key=lambda found: (found.start - found.stop, found.identity)
        )
        anchor_positions = (
            doc
            + offset
            + np.array(
                [pos for positions in position_lists for pos in positions], "<i8"
            )
        )
        yield doc, start, stop, source_excerpt[
            "doc"
        ], high - low, identity, block_address(doc), anchor_positions.tobytes()


def _align_chains(
    chains: Iterable[list],
    words: np.ndarray,
    source: np.ndarray,
    settings: DedupSettings,
) -> Iterator[AnchoredAlignment]:
    """Align each chain within its margins, caching results for chains with identical anchors and words."""
    margin, cache = _alignment_margin(settings), {}
    for chain in chains:
        start, source_start = max(chain[0][0] - margin, 0), max(chain[0][1] - margin, 0)
        anchors = [
            Anchor(pos - start, source_pos - source_start, *reaches)
            for pos, source_pos, *reaches in chain
        ]
        doc_words = words[
            start : start + max(a.position + a.reach for a in anchors) + margin
        ]
        source_words = source[
            source_start : source_start
            + max(a.source + a.source_reach for a in anchors)
            + margin
        ]
        if (
            key := (doc_words.tobytes(), source_words.tobytes(), *anchors)
        ) not in cache:
            cache[key] = list(
                align(
                    doc_words.tolist(),
                    source_words.tolist(),
                    anchors,
                    settings.min_words,
                    settings.min_identity,
                )
            )
        for low, high, identity in cache[key]:
            positions = [
                start + a.position
                for a in anchors
                if low <= a.position < high - a.reach
            ]
            yield Alignment(start + low, start + high, identity), positions


def _group_overlapping(
    alignments: Iterable[AnchoredAlignment],
) -> list[list[AnchoredAlignment]]:
    """Sort the alignments and group those that overlap."""
    groups, max_stop = [], 0
    for alignment, positions in sorted(alignments):
        if alignment.start >= max_stop:
            groups.append([])
        groups[-1].append((alignment, positions))
        max_stop = max(max_stop, alignment.stop)
    return groups


def _find_uncovered_seeds(parcels: pa.Table, spans: pa.Table) -> tuple[np.ndarray, ...]:
    """Return a block's linked seeds that no aligned span covers, hashing the source position to get the seed hash."""
    links = read_links(parcels)
    global_positions = links[:, DOC] + links[:, POSITION]
    docs = spans["doc"].to_numpy()
    num_started, num_ended = (
        np.sort(docs + spans[column].to_numpy()).searchsorted(global_positions, "right")
        for column in ("start", "stop")
    )
    links = links[num_started == num_ended]
    return *links[:, OWN_SIDE].T, mix64(links[:, SOURCE_DOC] + links[:, SOURCE]).view(
        np.int64
    )


def _emit_unaligned_seeds(parcels: pa.Table, spans: pa.Table) -> pa.Table:
    """Emit both endpoints of every anchor outside its chain's passages, each keyed by its own document block."""
    anchors = merge_anchor_rows(read_links(parcels))
    aligned_positions = np.frombuffer(b"".join(spans["placed"].to_pylist()), "<i8")
    unaligned = np.delete(
        anchors,
        (anchors[:, DOC] + anchors[:, POSITION]).searchsorted(aligned_positions),
        axis=0,
    )
    endpoints = np.vstack([unaligned[:, OWN_SIDE], unaligned[:, SOURCE_SIDE]])
    return serialize_blocks(block_address(endpoints[:, -1]), endpoints)


def _extract_candidate_runs(
    parcels: pa.Table, coded: pa.Table, settings: DedupSettings
) -> tuple[np.ndarray, ...]:
    """Return every n-gram of ``min_words`` words in a block whose first window contains an unaligned seed."""
    block, (positions, reaches, docs) = (
        Block.of(coded),
        deserialize_blocks(parcels, 3).T,
    )
    doc_idx = block.docs.searchsorted(docs)
    min_starts = block.offsets[doc_idx] + np.maximum(positions - settings.window + 1, 0)
    max_starts = np.minimum(
        block.offsets[doc_idx] + positions + reaches,
        block.offsets[doc_idx + 1] - settings.min_words,
    )
    start_counts, stop_counts = (
        np.bincount(bounds[min_starts <= max_starts], minlength=len(block.codes) + 1)
        for bounds in (min_starts, max_starts + 1)
    )
    starts = np.flatnonzero(np.cumsum(start_counts - stop_counts))

    word_hashes = mix64(block.codes)
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(settings.min_words):
        hashes = hashes * RUN_HASH_MULTIPLIER + word_hashes[shift:][starts]
    doc_idx = block.offsets.searchsorted(starts, "right") - 1
    return (
        starts - block.offsets[doc_idx],
        np.zeros_like(starts),
        block.docs[doc_idx],
        mix64(hashes).view(np.int64),
    )


def _find_exact_repeats(
    unaligned_seeds: DataFrame,
    word_codes: DataFrame,
    capacity: ShuffleCapacity,
    settings: DedupSettings,
) -> DataFrame:
    """Materialize exact ``min_words``-word matches with an earlier document, near unaligned seeds on both sides."""

    def emit_candidate_runs(share: HashSlice) -> DataFrame:
        return cogroup_blocks(
            unaligned_seeds,
            word_codes,
            lambda seeds, coded: share.offer(
                *_extract_candidate_runs(seeds, coded, settings)
            ),
            SHUFFLE_BLOCK_SCHEMA,
        )

    def links_to_spans(parcels: pa.Table) -> pa.Table:
        links = read_links(parcels)
        links = links[links[:, DOC] != links[:, SOURCE_DOC]]
        starts = links[:, POSITION].astype(np.int32)
        lengths = np.full(len(links), settings.min_words, np.int32)
        columns = (
            links[:, DOC],
            starts,
            starts + lengths,
            links[:, SOURCE_DOC],
            lengths,
            np.ones(len(links)),
        )
        return pa.table(
            list(columns),
            names=["doc", "start", "stop", "source_doc", "longest", "identity"],
        )

    link_tables = link_to_first_occurrence(
        emit_candidate_runs, count_rows(unaligned_seeds), capacity
    )
    repeats = materialize(
        _union(link_tables)
        .groupBy("address")
        .applyInArrow(links_to_spans, SPANS_SCHEMA),
        "exact-repeats",
    )
    drop_materialized(*link_tables)
    return repeats


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans into sorted passages per document, using the longest span's source and identity."""
    doc_window = Window.partitionBy(*KEY_COLUMNS).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = spans.withColumn(
        "opens", when(col("start") >= coalesce(prev_max_stop, lit(0)), col("start"))
    )
    by_passage = marked.withColumn(
        "first_word", F.max("opens").over(doc_window)
    ).groupBy(*KEY_COLUMNS, "first_word")
    longest = F.min(struct(-col("longest"), "source_id", "identity"))
    passages = by_passage.agg(
        (F.max("stop") - 1).alias("last_word"), longest.alias("longest")
    )
    source_id = nullif(col("longest.source_id"), lit(NULL_ID_SENTINEL))
    passage = struct("first_word", "last_word", source_id, "longest.identity")
    return passages.groupBy(*KEY_COLUMNS).agg(
        sort_array(collect_list(passage)).cast(PASSAGES_TYPE).alias("passages")
    )


def _remove_passages(found: Column) -> dict[str, Column]:
    passages = coalesce(found["passages"], array().cast(PASSAGES_TYPE))
    num_removed = aggregate(
        passages,
        lit(0),
        lambda acc, passage: acc + passage["last_word"] - passage["first_word"] + 1,
    )
    words_with_whitespace = regexp_extract_all(sanitized_text(), lit(r"\s*\S+\s*"), 0)
    remaining = remove_ranges(
        words_with_whitespace, passages["first_word"], passages["last_word"]
    )
    return {
        "text": when(found.isNull(), col("text")).otherwise(array_join(remaining, "")),
        "removed_passages": passages,
        "n_removed_words": num_removed.cast("long"),
    }
