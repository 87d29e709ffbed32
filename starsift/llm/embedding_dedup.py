"""Near-duplicate detection for embeddings: retrieve candidates by learned binary codes, then verify by exact cosine.

The Hamming tables are shuffled with sketches only, and full vectors are joined in just for entries with a candidate.
Pairs never leave a task, which emits a link count and one spanning edge per entry. Oversized buckets are split into
slices, and each pair of slices is compared in its own tile, so no candidate is dropped.

By the triangle inequality, vectors within half the threshold angle of a centroid form a clique. For dense clusters
found in the sample, links within the clique are counted directly and members are compared only with outside vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from starsift.llm.arrays import (
    split_by_weight,
    expand_ranges,
    find_run_starts,
    union_components,
)
from starsift.llm.batches import iter_slices
from starsift.llm.documents import KEY_COLUMNS, join_results, key_columns
from starsift.llm.groups import label_groups
from starsift.llm.quantisation import (
    MAX_TABLES,
    Quantiser,
    fit_quantiser,
    normalize_rows,
)
from starsift.operators.joins import lookup_join
from starsift.scratch import materialize

COSINE_THRESHOLD = 0.95
TARGET_RECALL = 0.98
SAMPLE_SIZE = 4_000
SLICE_SIZE = 512
ELEMENTS_PER_BATCH = 1 << 18

TILE_COLUMNS = ["bucket", "low", "high"]

# Minimum number of sampled vectors for a cluster to be treated as a clique.
MIN_SAMPLED_CLIQUE = 6
NO_CLIQUE = -1


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    recall: float = TARGET_RECALL,
    sample_size: int = SAMPLE_SIZE,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to a DataFrame with ``vec_id`` and ``embedding`` columns.

    Two vectors are linked only if their double-precision cosine similarity is at least ``threshold``. ``recall`` is
    the approximate recall at the threshold; it is higher for closer pairs, and identical vectors are always linked.
    The quantiser is fitted on at most ``sample_size`` vectors, but all vectors are indexed. ``n_links`` counts direct
    neighbours, ``component_id`` is the minimum id in the connected component, and ``kept`` marks its earliest member.

    All rows are returned. Null, empty and zero vectors, and those with null or non-finite elements, are never linked,
    nor are vectors of different lengths. Rows with the same id and vector count once and get the same result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold is a cosine above 0 and at most 1.")
    key = key_columns("vec_id", "embedding")
    content_hash = struct(xxhash64("embedding"), F.hash("embedding")).alias("content")
    valid = embeddings.filter(_is_finite_nonzero(col("embedding"))).select(
        *key, content_hash, "embedding"
    )
    n_vectors, max_dim = valid.agg(count("*"), F.max(size("embedding"))).first()
    defaults = {
        "n_links": lit(0).cast("long"),
        "component_id": col("vec_id").cast("long"),
        "kept": lit(True),
    }
    if not n_vectors:
        return embeddings.withColumns(defaults)

    sample_hash = xxhash64(*KEY_COLUMNS)
    sample_pool = valid.filter(
        pmod(sample_hash, lit(max(1, n_vectors // (2 * sample_size + 100)))) == 0
    )
    sample = (
        sample_pool.orderBy(sample_hash)
        .limit(sample_size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    sample = np.unique(_to_normalized_matrix(sample, max_dim), axis=0)
    quantiser = fit_quantiser(sample, n_vectors, threshold, recall)
    half_angle_cosine = np.sqrt((1 + threshold) / 2) + 1e-12
    encode = partial(
        _encode,
        quantiser=quantiser,
        centres=_find_cluster_centroids(sample, threshold),
        within=half_angle_cosine,
    )

    deduped = valid.groupBy("content").agg(
        first("embedding").alias("embedding"), count_distinct("id").alias("copies")
    )
    with_node_ids = deduped.withColumn("node", monotonically_increasing_id())
    index_schema = f"{with_node_ids.schema.toDDL()}, buckets array<long>, sketch array<long>, clique long"
    index = materialize(with_node_ids.mapInArrow(encode, index_schema), "vector-index")
    links = materialize(
        _search_tiles(index, quantiser, threshold, slice_size).union(
            _build_clique_links(index)
        ),
        "vector-links",
    )

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    nodes = index.join(degrees, "node", "left").select(
        "content", "node", n_links.alias("n_links")
    )
    row_keys = valid.select(*KEY_COLUMNS, "content").distinct()
    members = lookup_join(
        row_keys, nodes, "content", KEY_COLUMNS, counts=index["content", "copies"]
    )
    groups = label_groups(
        materialize(members.drop("content"), "vectors"),
        links.select("node", "root").distinct(),
    )
    return join_results(
        embeddings,
        groups,
        lambda row: {name: coalesce(row[name], defaults[name]) for name in defaults},
        key,
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _find_cluster_centroids(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return unit-length centroids of the sample's dense clusters. Row 0 is an all-zero placeholder for no cluster."""
    centres = [np.zeros(sample.shape[1])]
    unassigned = np.ones(len(sample), bool)
    for start in range(0, len(sample), SLICE_SIZE):
        for neighbours in sample[start : start + SLICE_SIZE] @ sample.T >= threshold:
            if (
                np.count_nonzero(in_cluster := neighbours & unassigned)
                >= MIN_SAMPLED_CLIQUE
            ):
                centres.append(sample[in_cluster].mean(axis=0))
                unassigned &= ~in_cluster
    return normalize_rows(np.array(centres))


def _build_clique_links(index: DataFrame) -> DataFrame:
    """Return ``(node, links, root)`` rows for the links within each clique."""
    members = index.filter(col("clique") != NO_CLIQUE).select(
        "node", "copies", "clique"
    )
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    link_count = (col("size") - col("copies")).alias("links")
    return lookup_join(members, cliques, "clique", ["node"]).select(
        "node", link_count, "root"
    )


def _search_tiles(
    index: DataFrame, quantiser: Quantiser, threshold: float, slice_size: int
) -> DataFrame:
    """Return ``(node, links, root)`` rows giving each linked node's link count and component root within each tile."""
    tiled = _replicate_to_tiles(
        index.select("node", "sketch", "clique", explode("buckets").alias("bucket")),
        slice_size,
    )
    retrieve = partial(_retrieve_candidates, radius=quantiser.sketch_radius)
    candidates = _map_tiles(
        tiled, retrieve, "node long, bucket long, low int, high int, slice int"
    )
    with_vectors = candidates.join(index.drop("content").hint("merge"), "node")
    rerank = partial(_rerank, radius=quantiser.sketch_radius, threshold=threshold)
    return _map_tiles(with_vectors, rerank, "node long, links long, root long")


def _replicate_to_tiles(entries: DataFrame, slice_size: int) -> DataFrame:
    """Assign each entry to a ``slice`` of its bucket and replicate it to every tile ``(low, high)`` with that slice.

    In an oversized bucket, each clique gets its own slices, which do not need to be compared with each other.
    """
    bucket_window = Window.partitionBy("bucket")
    n_slices = ceil(col("count") / slice_size)
    slice_end = F.sum(n_slices).over(bucket_window.orderBy("clique"))
    total_slices = F.sum(n_slices).over(bucket_window)
    layout = {"first": slice_end - n_slices, "own": n_slices, "total": total_slices}
    counts = (
        entries.groupBy("bucket", "clique")
        .count()
        .withColumn("size", F.sum("count").over(bucket_window))
    )
    join_key = struct("bucket", "clique").alias("part")
    oversized = counts.filter(col("size") > slice_size).select(
        join_key, *(layout[name].alias(name) for name in layout)
    )

    joined = lookup_join(
        entries.select("*", join_key),
        materialize(oversized, "crowded-buckets"),
        "part",
        ["node"],
        "left",
    )
    n_skipped = when(col("clique") != NO_CLIQUE, col("own"))
    joined = joined.withColumn("skipped", n_skipped).fillna(
        {"first": 0, "own": 1, "total": 1, "skipped": 0}
    )
    n_tiles = col("total") - col("skipped")
    joined = joined.withColumn(
        "step", explode(when(n_tiles > 0, sequence(lit(0), n_tiles - 1)))
    )
    entry_slice = (col("first") + pmod(F.hash("node"), col("own"))).cast("int")
    other_slice = ((col("first") + col("skipped") + col("step")) % col("total")).cast(
        "int"
    )
    return joined.select(
        *entries.columns,
        entry_slice.alias("slice"),
        least(entry_slice, other_slice).alias("low"),
        greatest(entry_slice, other_slice).alias("high"),
    )


def _map_tiles(
    entries: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles. Most have one or two rows, too few to justify a Python call each."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_tile_start = int(
                find_run_starts(_find_run_ends(batch, TILE_COLUMNS))[-1]
            )
            if last_tile_start:
                yield func(batch[:last_tile_start])
            pending = [batch[last_tile_start:]]
        yield from map(func, pending)

    return (
        entries.repartition(*TILE_COLUMNS)
        .sortWithinPartitions(*TILE_COLUMNS, "slice")
        .mapInArrow(process_partition, schema)
    )


def _encode(
    batches: Iterator[pa.RecordBatch],
    quantiser: Quantiser,
    centres: np.ndarray,
    within: float,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (
            batch[rows] for rows in iter_slices(batch["embedding"], ELEMENTS_PER_BATCH)
        ):
            vectors = _to_normalized_matrix(chunk["embedding"], len(quantiser.mean))
            codes = quantiser.codes(vectors)
            in_clique = vectors @ centres.T >= within
            for name, matrix in (
                ("buckets", quantiser.buckets(codes)),
                ("sketch", quantiser.sketches(codes)),
            ):
                offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
                chunk = chunk.append_column(
                    name, pa.ListArray.from_arrays(offsets, matrix.ravel())
                )
            # Include the vector length in the clique id, since vectors of different lengths are never linked.
            clique_ids = (
                in_clique.argmax(axis=1)
                + len(centres) * chunk["embedding"].value_lengths().to_numpy()
            )
            yield chunk.append_column(
                "clique",
                pa.array(np.where(in_clique.any(axis=1), clique_ids, NO_CLIQUE)),
            )


def _retrieve_candidates(tiles: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Return the entries that have at least one candidate match in their tile."""
    has_candidate = np.zeros(len(tiles), bool)
    for left, right in _iter_candidate_pairs(tiles, radius, ELEMENTS_PER_BATCH):
        has_candidate[left] = has_candidate[right] = True
    return tiles.select(["node", *TILE_COLUMNS, "slice"]).filter(has_candidate)


def _rerank(tiles: pa.RecordBatch, radius: int, threshold: float) -> pa.RecordBatch:
    """Verify candidates by cosine similarity, counting each pair only in the first hash table where it collides."""
    lengths = tiles["embedding"].value_lengths().to_numpy()
    vectors = _to_normalized_matrix(tiles["embedding"], lengths.max())
    buckets = _to_matrix(tiles["buckets"]).T.copy()
    table_ids = tiles["bucket"].to_numpy() % MAX_TABLES
    copies = tiles["copies"].to_numpy()
    link_counts = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))
    for left, right in _iter_candidate_pairs(
        tiles, radius, max(1, 16 * ELEMENTS_PER_BATCH // lengths.max())
    ):
        for table_id, keys in enumerate(buckets):
            is_new = (table_id >= table_ids[left]) | (keys[left] != keys[right])
            left, right = left[is_new], right[is_new]
        cosines = np.einsum("ij,ij->i", vectors[left], vectors[right])
        is_match = (cosines >= threshold) & (lengths[left] == lengths[right])
        left, right = left[is_match], right[is_match]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = union_components(roots, left, right)
    nodes = tiles["node"].to_numpy()
    return pa.record_batch(
        {"node": nodes, "links": link_counts, "root": nodes[roots]}
    ).filter(link_counts > 0)


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, radius: int, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs whose sketches are within Hamming distance ``radius``, excluding same-clique pairs.

    Compares about ``batch_size`` pairs at a time, across a tile's two slices or within its single slice.
    """
    is_single_slice = tiles["low"].to_numpy() == tiles["high"].to_numpy()
    right_starts = np.where(
        is_single_slice,
        np.arange(1, len(tiles) + 1),
        _find_run_ends(tiles, [*TILE_COLUMNS, "slice"]),
    )
    pair_counts = _find_run_ends(tiles, TILE_COLUMNS) - right_starts
    sketch_words = _to_matrix(tiles["sketch"]).view(np.uint64).T.copy()
    clique_ids = tiles["clique"].to_numpy()
    for start, stop in split_by_weight(pair_counts, batch_size):
        left, right = expand_ranges(right_starts[start:stop], pair_counts[start:stop])
        left += start
        is_candidate = (
            sum(np.bitwise_count(word[left] ^ word[right]) for word in sketch_words)
            <= radius
        )
        is_candidate &= (clique_ids[left] == NO_CLIQUE) | (
            clique_ids[left] != clique_ids[right]
        )
        yield left[is_candidate], right[is_candidate]


def _find_run_ends(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of consecutive rows with equal ``columns`` values."""
    starts = np.unique(
        np.concatenate([find_run_starts(batch[name].to_numpy()) for name in columns])
    )
    ends = np.append(starts[1:], len(batch))
    return ends.repeat(ends - starts)


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_normalized_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return the vectors as a float64 matrix of unit-length rows, zero-padded to ``dim`` columns."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return normalize_rows(matrix)
