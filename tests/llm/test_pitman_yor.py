"""Test the Pitman-Yor sampler against exact posteriors, and scoring against reference counts and held-out text."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import jobs, pitman_yor, seating
from starsift.llm.bigram_grid import compress_arrays, decompress_arrays
from tests.comparison import rows
from tests.llm.corpora import (
    with_extra_columns,
    collect_with_clutter,
    create_documents_df,
    make_edge_case_rows,
    split_words,
)

VOCABULARY = [f"w{index}" for index in range(30)]
FAST_FIT_PARAMS = {"burn_in": 1, "samples": 2, "bytes_per_cell": 8_000}


def generate_markov_text(seed):
    """Generate text whose words mostly follow vocabulary order, with one high-frequency bigram."""
    rng = random.Random(seed)
    word_index = 0
    words = []
    for _ in range(40):
        word_index = (word_index + 1) % 30 if rng.random() < 0.8 else rng.randrange(30)
        words.append(VOCABULARY[word_index])
    return " ".join(words + ["w0", "w1"] * 10)


TRAINING = [(doc_id, generate_markov_text(doc_id)) for doc_id in range(200)] + [
    (None, None),
    (None, None),
    (0, generate_markov_text(0)),
]


def tokens(text):
    return [*split_words(text, fold=True), ""]


def assert_counts_and_base(scored_rows, texts, training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for row, text in zip(scored_rows, texts):
        assert (row.n_tokens, row.n_known) == (
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in tokens(text)
            )
        )
        assert row.score < 0 and row.perplexity == pytest.approx(
            10 ** (-row.score / row.n_tokens)
        )


@pytest.fixture(scope="module")
def model(spark):
    return pitman_yor.fit(
        with_extra_columns(create_documents_df(spark, TRAINING)), **FAST_FIT_PARAMS
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 70_000)))
def test_array_compression_round_trip(hashes, counts):
    arrays = [
        np.array(hashes, np.uint64),
        np.sort(np.array(hashes, np.uint64)),
        np.array(counts, np.int64),
    ]
    assert [
        (actual.dtype, actual.tolist())
        for actual in decompress_arrays(compress_arrays(*arrays))
    ] == [(expected.dtype, expected.tolist()) for expected in arrays]


def test_sampled_table_counts_match_chinese_restaurant_process():
    discount = 0.6
    strength = 1.5
    base_probs = np.array([0.3, 0.1])
    observations = [0, 1, 0, 0, 1, 0, 1]
    exact_weights, customer_counts = {(0, 0): 1.0}, Counter()
    for dish in observations:
        previous_weights, exact_weights = exact_weights, Counter()
        for table_counts, weight in previous_weights.items():
            exact_weights[table_counts] += weight * (
                customer_counts[dish] - discount * table_counts[dish]
            )
            new_table_counts = tuple(
                count + (index == dish) for index, count in enumerate(table_counts)
            )
            exact_weights[new_table_counts] += (
                weight * (strength + discount * sum(table_counts)) * base_probs[dish]
            )
        customer_counts[dish] += 1

    rng, num_chains = np.random.default_rng(0), 40_000
    table_counts = np.ones((num_chains, 2), np.int64)
    for _ in range(12):
        weights = (
            seating.sample_new_table_weights(
                table_counts.sum(axis=1), strength, discount, rng
            )[:, None]
            * base_probs
        )
        table_counts = seating.sample_table_counts(
            np.tile([4, 3], num_chains), weights.ravel(), discount, rng
        ).reshape(num_chains, 2)
    state_counts = Counter(map(tuple, table_counts.tolist()))
    assert all(
        abs(state_counts[state] / num_chains - weight / exact_weights.total()) < 0.008
        for state, weight in exact_weights.items()
    )


@pytest.mark.parametrize("weight", [5.0, 60.0, 900.0, 1e5])
def test_sampler_matches_exact_moments_for_large_customer_counts(weight):
    num_customers = seating.MAX_TABULATED_CUSTOMERS + 1
    log_weights = seating.log_stirling(num_customers, 0.7)[num_customers] + np.arange(
        num_customers + 1
    ) * math.log(weight)
    pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = pmf @ np.arange(num_customers + 1)
    std = math.sqrt(pmf @ (np.arange(num_customers + 1) - mean) ** 2)
    samples = seating.sample_table_counts(
        np.full(20_000, num_customers),
        np.full(20_000, weight),
        0.7,
        np.random.default_rng(1),
    )
    assert abs(samples.mean() - mean) < 0.25 * std and samples.std() == pytest.approx(
        std, rel=0.1
    )


def test_recovers_strength_parameter_from_simulated_data():
    rng = np.random.default_rng(2)
    table_counts = np.zeros(3_000, np.int64)
    for num_customers in range(100):
        table_counts += rng.random(len(table_counts)) < (20 + 0.5 * table_counts) / (
            20 + num_customers
        )
    log_likelihood = seating.strength_log_likelihood(
        np.full(len(table_counts), 100), table_counts, 0.5
    )
    assert seating.sample_strengths(log_likelihood, rng)[
        seating.size_class(100)
    ] == pytest.approx(20, rel=0.15)


def test_text_probabilities_sum_to_one(spark):
    # Training texts are so short that texts of more than seven words have negligible probability.
    training_df = create_documents_df(
        spark, enumerate(["", "a", "b", "a b", "b", ""] * 20)
    )
    short_text_model = pitman_yor.fit(
        training_df, burn_in=0, samples=2, bytes_per_cell=100
    )
    texts = [
        " ".join(words)
        for length in range(8)
        for words in product(["a", "b", "unknown"], repeat=length)
    ]
    total = sum(
        10**score
        for (score,) in rows(
            pitman_yor.score(
                create_documents_df(spark, enumerate(texts)), short_text_model
            ),
            "score",
        )
    )
    assert 0.995 < total <= 1


def test_context_raises_held_out_scores_and_lowers_shuffled_score(
    spark, model, as_if_large
):
    held_out_texts = [generate_markov_text(seed) for seed in range(1_000, 1_600)]
    shuffled_text = " ".join(random.Random(0).sample(held_out_texts[0].split(), 60))
    texts = [*held_out_texts, shuffled_text]
    *held_out_rows, shuffled_row = scored_rows = (
        pitman_yor.score(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.fixed.side == 3
    assert_counts_and_base(scored_rows, texts, [text for _, text in TRAINING])
    assert (
        all(row.score > 0.7 * row.base_score for row in held_out_rows)
        and shuffled_row.score < shuffled_row.base_score
    )


def test_edge_case_scores_are_independent_of_training_partitioning(spark, model):
    docs_df = with_extra_columns(
        create_documents_df(
            spark,
            [
                *make_edge_case_rows(),
                (1, generate_markov_text(1).upper()),
                (1, generate_markov_text(1).upper()),
            ],
        )
    )
    refitted_model = pitman_yor.fit(
        create_documents_df(spark, TRAINING, 1), **FAST_FIT_PARAMS
    )
    scored_dfs = (
        pitman_yor.score(docs_df, fitted_model).orderBy("doc_id", "text")
        for fitted_model in (model, refitted_model)
    )
    original_rows, refitted_rows = map(collect_with_clutter, scored_dfs)
    assert len(original_rows) == len(make_edge_case_rows()) + 2
    assert_counts_and_base(
        original_rows,
        [row.text for row in original_rows],
        [text for _, text in TRAINING],
    )
    assert [row.score for row in original_rows] == pytest.approx(
        [row.score for row in refitted_rows], rel=1e-12
    )


def test_saved_model_is_self_contained_and_preserves_scores(spark, model, tmp_path):
    pitman_yor.save(spark, model, str(tmp_path / "model"))
    loaded_model = pitman_yor.load(spark, str(tmp_path / "model"))
    model_dfs = [
        loaded_model.counts.vocabulary,
        loaded_model.counts.cells,
        *loaded_model.tables,
        *loaded_model.totals,
    ]
    assert all(str(tmp_path) in file for df in model_dfs for file in df.inputFiles())
    docs_df = create_documents_df(
        spark, enumerate([generate_markov_text(2_000), "w3 unknown w4", None])
    )
    expected, actual = (
        dict(rows(pitman_yor.score(docs_df, fitted_model), "doc_id", "score"))
        for fitted_model in (model, loaded_model)
    )
    assert actual == pytest.approx(expected, rel=1e-12)


def test_handles_empty_training_and_scoring_input(spark, model):
    scored_df = pitman_yor.score(
        create_documents_df(spark, [(1, "two words")]),
        pitman_yor.fit(create_documents_df(spark, [])),
    )
    assert rows(scored_df, "n_tokens", "n_known", "base_score", "score") == [
        (3, 0, 0.0, 0.0)
    ]
    assert pitman_yor.score(create_documents_df(spark, []), model).collect() == []


def test_job_outperforms_unigram_model_on_held_out_documents(spark, small_shop):
    texts = dict(rows(jobs.read_table(spark, small_shop), "doc_id", "text"))
    training_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 10
    }
    scored_rows = jobs.perplexity_scores(spark, small_shop).collect()
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert {row.doc_id for row in held_out_rows} == texts.keys() - training_texts.keys()
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(tokens(text)) for text in training_texts.values())
    }
    assert_counts_and_base(
        scored_rows, [texts[row.doc_id] for row in scored_rows], training_texts.values()
    )
    assert np.mean([row.score > row.base_score for row in held_out_rows]) > 0.9
