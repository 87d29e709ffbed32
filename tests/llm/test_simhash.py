"""Test SimHash against a reference implementation and tree search against brute-force comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from starsift.frames import create_literal_df
from starsift.llm import jobs, simhash
from starsift.llm.vantage_trees import LEAF_SIZE, link_within_radius, build_forest
from tests.comparison import rows
from tests.llm.corpora import (
    with_extra_columns,
    collect_with_clutter,
    find_connected_components,
    create_documents_df,
    make_edge_case_rows,
    split_words,
    generate_text,
)


def compute_reference_simhash(text):
    words = split_words(text, fold=True)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_fingerprints(seed, radius):
    """Generate isolated pairs near the radius (so every edge matters), a long chain and a dense cluster."""
    rng = np.random.default_rng(seed)

    def flip_bits(value, num_bits, bit_width=64):
        return value ^ sum(
            1 << int(bit) for bit in rng.choice(bit_width, num_bits, replace=False)
        )

    values = rng.integers(2**64, size=700, dtype=np.uint64).tolist()
    values += [
        flip_bits(value, radius + (i % 4 == 0)) for i, value in enumerate(values)
    ]
    for _ in range(200):
        values.append(flip_bits(values[-1], radius))
    values += [flip_bits(0, rng.integers(9), 16) for _ in range(800)]
    return np.unique(np.array(values, np.uint64))


def find_pairs_within_radius(values, radius):
    left, right = np.nonzero(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= radius, 1)
    )
    return zip(values[left].tolist(), values[right].tolist())


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_forest_components_match_brute_force(radius):
    values = generate_fingerprints(radius, radius)
    edges = [
        edge
        for tree in build_forest(radius)
        for edge in zip(*tree.spanning_links(values, np.ones(len(values), bool)))
    ]
    assert find_connected_components(
        values.tolist(), edges
    ) == find_connected_components(
        values.tolist(), find_pairs_within_radius(values, radius)
    )


def test_triangle_inequality_prunes_most_comparisons():
    values = np.random.default_rng(0).integers(2**64, size=30_000, dtype=np.uint64)
    leaves = (
        leaf
        for tree in build_forest(4)
        for leaf in tree.descend(values, np.sort(tree.paths(values)), LEAF_SIZE)
    )
    assert (
        sum((stop - start).sum() for _, start, stop in leaves)
        < 0.01 * len(values) ** 2 / 2
    )


def test_sharding_preserves_connected_components(spark, as_if_large):
    values = generate_fingerprints(11, 4)
    fingerprints_df = create_literal_df(
        spark, zip(values.view(np.int64).tolist()), "fingerprint long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in rows(link_within_radius(fingerprints_df, 4, shard_size=40))
    ]
    assert find_connected_components(
        values.tolist(), edges
    ) == find_connected_components(values.tolist(), find_pairs_within_radius(values, 4))


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark, as_if_large):
    original = generate_text(1, 1_500)
    records = [
        (doc_id, original.upper() + f" reprint {doc_id % 7}")
        for doc_id in range(20, 60)
    ]
    records += [
        (10, original),
        (None, original),
        (11, generate_text(2, 1_500)),
        *make_edge_case_rows(5_000),
    ]
    docs_df = with_extra_columns(create_documents_df(spark, records))
    grouped = collect_with_clutter(simhash.near_duplicates(docs_df))
    assert Counter(row[:2] for row in grouped) == Counter(records)
    assert all(
        row.fingerprint % 2**64 == compute_reference_simhash(row.text)
        for row in grouped
    )
    component_ids = {
        row.doc_id: row.component_id for row in grouped if row.doc_id is not None
    }
    assert {
        doc_id: component_id
        for doc_id, component_id in component_ids.items()
        if doc_id != component_id
    } == {
        **dict.fromkeys(range(20, 60), 10),
        **dict.fromkeys((9001, 9002), 9000),
    }
    assert Counter(row.component_id for row in grouped if row.doc_id is None) == {
        None: 2,
        9000: 2,
        10: 1,
    }

    deduplicated = collect_with_clutter(simhash.drop_near_duplicates(docs_df))
    assert Counter(row[:2] for row in deduplicated) == Counter(
        {row[:2] for row in grouped if row.kept}
    )
    assert len(deduplicated) == 13


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicates(create_documents_df(spark, [])).collect() == []


def test_job_components_match_brute_force(spark, small_shop):
    grouped = jobs.simhash_groups(spark, small_shop).collect()
    fingerprints = {row.doc_id: int(row.fingerprint, 16) for row in grouped}
    components = find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        ),
    )
    assert all(row.fingerprint == f"{fingerprints[row.doc_id]:016x}" for row in grouped)
    assert {row.doc_id: row.component_id for row in grouped} == {
        doc_id: min(component) for doc_id, component in components.items()
    }
