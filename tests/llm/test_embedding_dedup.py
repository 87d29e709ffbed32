"""Test near-duplicate retrieval with learned hash codes against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from starsift.frames import create_literal_df
from starsift.llm import jobs
from starsift.llm.embedding_dedup import find_near_duplicates
from starsift.llm.quantisation import fit_quantiser, learn_rotation, normalize_rows
from tests.comparison import assert_same_rows, rows
from tests.llm.corpora import (
    with_extra_columns,
    collect_with_clutter,
    find_connected_components,
)


def create_embeddings_df(spark, records):
    return create_literal_df(
        spark, records, "vec_id long, embedding array<double>"
    ).repartition(3)


def rotate_vectors(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    directions = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def compute_expected_links(vectors):
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    np.fill_diagonal(adjacency, False)
    return adjacency


def test_rotation_is_orthogonal_and_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2_000, 16)) * np.linspace(0.1, 2, 16)
    rotation = learn_rotation(points, rng)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16))).Q
    errors = [
        ((np.sign(points @ matrix) - points @ matrix) ** 2).sum()
        for matrix in (rotation, random_rotation, np.eye(16))
    ]
    assert rotation @ rotation.T == pytest.approx(np.eye(16))
    assert errors == sorted(errors)


@pytest.mark.parametrize(("width", "offset"), [(3, 0), (64, 0), (64, 2), (400, 0.5)])
def test_codes_are_balanced_and_retrieve_pairs_at_threshold(width, offset):
    rng = np.random.default_rng(width)
    sample, held_out = (
        normalize_rows(rng.normal(size=(1_000, width)) + offset) for _ in range(2)
    )
    quantiser = fit_quantiser(sample, 100_000, 0.95, 0.98)
    codes = quantiser.codes(held_out)
    neighbor_codes = quantiser.codes(rotate_vectors(held_out, 0.95, rng))
    assert np.abs(codes.mean(axis=0) - 0.5).max() < 0.12
    assert (quantiser.buckets(codes) == quantiser.buckets(neighbor_codes)).any(
        axis=1
    ).mean() >= 0.94


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.normal(size=(1_200, 48)))
    vectors = np.vstack(
        [
            originals,
            rotate_vectors(originals[:800], 0.9501, rng),
            rotate_vectors(originals[800:], 0.9499, rng),
        ]
    )
    result_df = find_near_duplicates(
        create_embeddings_df(spark, enumerate((3 * vectors).tolist())), sample_size=500
    )
    actual = np.array(rows(result_df.orderBy("vec_id"), "n_links")).ravel()
    expected = compute_expected_links(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.93 * expected.sum()


def test_counts_each_link_once_with_skewed_buckets_and_duplicates(spark, as_if_large):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(400, 32)))
    cluster = rotate_vectors(base_vectors[:1].repeat(200, axis=0), 0.998, rng)
    arc = np.outer(np.cos(np.arange(8) * 0.17), np.eye(32)[0]) + np.outer(
        np.sin(np.arange(8) * 0.17), np.eye(32)[1]
    )
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                cluster,
                cluster[:3].repeat(30, axis=0),
                base_vectors[5:9],
                arc,
            ]
        )
    )
    result_df = find_near_duplicates(
        create_embeddings_df(spark, enumerate(vectors.tolist())), slice_size=40
    )

    adjacency = compute_expected_links(vectors)
    components = find_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    expected = [
        (
            vec_id,
            int(adjacency[vec_id].sum()),
            min(components[vec_id]),
            vec_id == min(components[vec_id]),
        )
        for vec_id in components
    ]
    assert_same_rows(
        rows(result_df, "vec_id", "n_links", "component_id", "kept"), expected
    )


@pytest.mark.parametrize(
    "sample_size", [5, 4_000], ids=["without cliques", "with cliques"]
)
def test_recall_for_overlapping_clusters_with_border_points(spark, sample_size):
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.normal(size=(600, 32)))
    centres = np.vstack(
        [base_vectors[:1], rotate_vectors(base_vectors[:1], 0.955, rng)]
    ).repeat(100, axis=0)
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(centres, 0.995, rng),
            rotate_vectors(centres[::4], 0.97, rng),
        ]
    )
    result_df = find_near_duplicates(
        create_embeddings_df(spark, enumerate(vectors.tolist())),
        sample_size=sample_size,
        slice_size=16,
    )
    actual = np.array(rows(result_df.orderBy("vec_id"), "n_links")).ravel()
    expected = compute_expected_links(vectors).sum(axis=1)
    assert (
        (actual <= expected).all()
        and actual[-50:].sum() >= 0.9 * expected[-50:].sum()
        and actual.sum() >= 0.95 * expected.sum()
    )


def test_links_large_dense_cluster_without_pairwise_comparisons(spark):
    rng = np.random.default_rng(4)
    base_vectors = normalize_rows(rng.normal(size=(60_000, 24)))
    vectors = np.vstack(
        [
            rotate_vectors(base_vectors[:1].repeat(30_000, axis=0), 0.995, rng),
            base_vectors[1:],
        ]
    )
    result_df = find_near_duplicates(
        create_embeddings_df(spark, enumerate(vectors.tolist()))
    ).filter("vec_id < 30000")
    assert rows(result_df.groupBy("n_links", "component_id").count()) == [
        (29_999, 0, 30_000)
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    records = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
    ]
    records += [
        (22, [1.0, 1.0, 0.0]),
        (None, [-1.0, -1.0]),
        (None, None),
        *enumerate(invalid_vectors),
    ]
    result = collect_with_clutter(
        find_near_duplicates(with_extra_columns(create_embeddings_df(spark, records)))
    )
    expected = [
        (20, 2, 20, True),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (22, 0, 22, True),
    ]
    expected += [
        (vec_id, 0, vec_id, True)
        for vec_id in (None, None, *range(len(invalid_vectors)))
    ]
    assert_same_rows(
        [(row.vec_id, row.n_links, row.component_id, row.kept) for row in result],
        expected,
    )


def test_handles_identical_vectors_and_empty_input(spark):
    result_df = find_near_duplicates(
        create_embeddings_df(spark, [(vec_id, [2.0]) for vec_id in range(5)])
    )
    assert set(rows(result_df, "n_links", "component_id")) == {(4, 0)}
    assert find_near_duplicates(create_embeddings_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_shop):
    embeddings_df = jobs.read_table(spark, small_shop, "embeddings").orderBy("vec_id")
    expected = compute_expected_links(
        np.array([row.embedding for row in embeddings_df.collect()])
    ).sum(axis=1)
    assert rows(
        jobs.embedding_groups(spark, small_shop).orderBy("vec_id"), "n_links"
    ) == list(zip(expected))
