"""Test chaining and alignment against quadratic dynamic programming, and deduplication on known duplicates."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import jobs
from starsift.llm.chaining import (
    GAP_COST,
    Anchor,
    align,
    compute_chain_scores,
    extract_chains,
    edit_distance,
    extend,
    merge_anchors,
)
from starsift.llm.substring_dedup import DedupSettings, remove_repeated_passages
from tests.comparison import assert_same_rows, rows
from tests.llm.corpora import (
    with_extra_columns,
    collect_with_clutter,
    create_documents_df,
    make_edge_case_rows,
    split_words,
    words,
)


def assert_no_duplicate_substrings(texts, result, min_words):
    doc_ids_by_hash = defaultdict(set)
    for row in result:
        tokens = split_words(texts[row.doc_id], fold=True)
        removed_positions = {
            pos
            for span in row.removed_passages
            for pos in range(span.first_word, span.last_word + 1)
        }
        assert split_words(row.text, fold=True) == [
            token for pos, token in enumerate(tokens) if pos not in removed_positions
        ]
        assert len(removed_positions) == row.n_removed_words
        for span in row.removed_passages:
            assert (
                span.source_doc_id < row.doc_id
                and span.last_word - span.first_word + 1 >= min_words
            )
        for start in range(len(tokens) - min_words + 1):
            if removed_positions.isdisjoint(range(start, start + min_words)):
                doc_ids_by_hash[hash(tuple(tokens[start : start + min_words]))].add(
                    row.doc_id
                )
    assert max(map(len, doc_ids_by_hash.values())) == 1


@settings(deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(0, 400), st.integers(0, 400), max_size=40))
def test_fenwick_tree_finds_optimal_chains(matches):
    anchors = [Anchor(*match) for match in sorted(matches.items())]
    expected_scores = []
    for current in anchors:
        candidate_scores = (
            score
            - GAP_COST
            * (current.position - previous.position + current.source - previous.source)
            for previous, score in zip(anchors, expected_scores)
            if previous.source < current.source
        )
        expected_scores.append(1 + max([0, *candidate_scores]))
    assert compute_chain_scores(anchors)[0] == pytest.approx(expected_scores)
    chains = list(extract_chains(anchors))
    assert sorted(anchor for chain in chains for anchor in chain) == anchors
    assert all(
        a.position < b.position and a.source < b.source
        for chain in chains
        for a, b in zip(chain, chain[1:])
    )


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 2), max_size=12), st.lists(st.integers(0, 2), max_size=12)
)
def test_wavefront_edit_distance_matches_reference(left, right):
    costs = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_token in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_token != right_token),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    assert edit_distance(left, right, 5) == (costs[-1] if costs[-1] <= 5 else None)


def test_extension_spans_edits_but_excludes_spurious_match():
    assert extend("abcdeXfghijklPmQRSTUVW", "abcdefghijklpmqrstuvw") == (13, 12, 1)


def test_removes_only_exact_and_near_duplicate_passages(spark):
    passage = words(1, 150)
    second_passage = words(2, 60)
    edited = [
        f"typo{pos}" if pos % 30 == 15 else word
        for pos, word in enumerate(passage)
        if pos != 70
    ]
    edited.insert(100, "inserted")
    input_bodies = [
        passage + ["|"] + second_passage,
        [word.upper() for word in passage],
        edited,
        passage[20:70],
        passage[20:69],
        second_passage + words(3, 40) + passage,
        [],
    ]
    expected_bodies = [input_bodies[0], [], [], [], input_bodies[4], words(3, 40), []]

    def pad_with_unique_text(bodies):
        return [
            (
                n,
                " ".join(
                    [*words(100 + n, 30), f"<{n}", *body, f"{n}>", *words(200 + n, 30)]
                ),
            )
            for n, body in bodies
        ]

    result = (
        remove_repeated_passages(
            create_documents_df(spark, pad_with_unique_text(enumerate(input_bodies)))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:2] for row in result] == pad_with_unique_text(
        enumerate(expected_bodies)
    )
    assert result[2].removed_passages == [(31, 180, 0, pytest.approx(1 - 7 / 150))]


def test_removes_passages_with_up_to_20_percent_of_words_edited(spark):
    # The typos are synthetic.
    rng = random.Random(6)
    cases = [
        (size, range(4, size - 4, step))
        for size in (50, 60, 75, 100)
        for step in (5, 6, 8, 10)
    ]
    for size in (50, 60, 75, 100):
        cases += [
            (size, rng.sample(range(12, size - 12), size // 10)) for _ in range(5)
        ]
    cases += [
        (100, rng.sample(range(1, 99), num_edits))
        for num_edits in (10, 15, 20)
        for _ in range(10)
    ]
    texts = []
    for case_id, (size, typo_positions) in enumerate(cases):
        passage = [f"w{case_id}-{pos}" for pos in range(size)]
        texts += [
            " ".join(passage),
            " ".join(
                "typo" if pos in typo_positions else word
                for pos, word in enumerate(passage)
            ),
        ]
    result = (
        remove_repeated_passages(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result[::2]] == texts[::2]
    assert [row.doc_id for row in result[1::2] if row.n_removed_words < 50] == []


def test_aligns_passage_adjacent_to_low_similarity_text():
    source = list(range(160))
    copy = [
        word if (word != 30 if word < 60 else word % 20 >= 16) else -1
        for word in source
    ]
    (chain,) = extract_chains(
        merge_anchors(
            (pos, pos, 0, 0)
            for pos in range(157)
            if copy[pos : pos + 4] == source[pos : pos + 4]
        )
    )
    assert list(align(copy, source, chain, 50, 0.8)) == [
        (0, 60, pytest.approx(59 / 60))
    ]


def test_finds_passage_when_all_seeds_first_occur_in_other_documents(spark):
    passage = words(4, 70)
    texts = [" ".join(part) for part in (passage[:45], passage[25:], passage, passage)]
    result_df = remove_repeated_passages(
        create_documents_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    assert [row.text for row in result_df.collect()] == [*texts[:3], ""]


def test_finds_edited_passage_when_all_seeds_first_occur_in_other_documents(spark):
    # The typo is synthetic.
    passage = words(4, 70)
    edited = [*passage[:35], "typo", *passage[36:]]
    texts = [" ".join(part) for part in (passage[:45], passage[25:], passage, edited)]
    result = (
        remove_repeated_passages(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [*texts[:3], ""]
    assert result[3].removed_passages == [(0, 69, 2, pytest.approx(69 / 70))]


def test_deduplicates_mixed_common_and_periodic_text(spark, as_if_large):
    rng = random.Random(5)
    shared_passages = [words(seed, 40) for seed in range(3)] + [
        ["la"] * 40,
        ["tick", "tock"] * 20,
    ]

    def sample_fragment():
        source = rng.choice([*shared_passages, words(rng.getrandbits(30), 40)])
        return source[rng.randrange(20) :][: rng.randrange(1, 25)]

    texts = [
        " ".join(word for _ in range(rng.randrange(6)) for word in sample_fragment())
        for _ in range(300)
    ]
    result = remove_repeated_passages(
        create_documents_df(spark, enumerate(texts)), DedupSettings(12, 0.8, 3, 5)
    ).collect()
    assert_no_duplicate_substrings(texts, result, 12)


def test_preserves_edge_case_text_unless_duplicated(spark):
    long_text = dict(make_edge_case_rows())[9010]
    duplicates = [
        (9998, "echo " * 2_000),
        (9999, f" {long_text} "),
        (None, f"own\n{long_text}\nend"),
    ]
    result = collect_with_clutter(
        remove_repeated_passages(
            with_extra_columns(
                create_documents_df(spark, [*make_edge_case_rows(), *duplicates])
            )
        )
    )
    assert_same_rows(
        [row[:2] for row in result],
        [*make_edge_case_rows(), (9998, ""), (9999, ""), (None, "own\nend")],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_job_removes_long_substrings_shared_across_documents(spark, small_shop):
    texts = dict(rows(jobs.read_table(spark, small_shop), "doc_id", "text"))
    result = jobs.substring_dedup(spark, small_shop).collect()
    assert_no_duplicate_substrings(texts, result, 50)
    for row in result:
        assert row.removed_passages or row.text == texts[row.doc_id]
        for span in row.removed_passages:
            removed_words = split_words(texts[row.doc_id], fold=True)[
                span.first_word : span.last_word + 1
            ]
            source_words = set(split_words(texts[span.source_doc_id], fold=True))
            assert sum(word in source_words for word in removed_words) >= 0.8 * len(
                removed_words
            )
