"""Test that substring deduplication optimizations limit disk usage without changing results."""

import random
from collections import Counter
from contextlib import nullcontext

import numpy as np

from starsift.llm import parcels, substring_dedup, word_links
from starsift.llm.chaining import FLANK_WORDS, extend, may_cross
from starsift.scratch import materialize
from tests.llm.corpora import create_documents_df
from tests.shuffles import shuffle_bytes


def test_flank_prefilter_has_no_false_negatives():
    rng = np.random.default_rng(3)
    left, right = np.hstack(
        [
            rng.integers(vocab_size, size=(2, 500, 40))
            for vocab_size in (2, 3, 4, 6, 200)
        ]
    )
    is_candidate = may_cross(left[:, :FLANK_WORDS], right[:, :FLANK_WORDS])
    crosses_flank = np.array(
        [
            max(extend(*pair)[:2]) >= FLANK_WORDS
            for pair in zip(left.tolist(), right.tolist())
        ]
    )
    assert crosses_flank.any() and is_candidate[crosses_flank].all()
    assert not is_candidate[-500:].any()


def test_finds_passages_across_blocks_with_bounded_shuffle_size(spark, monkeypatch):
    # Synthetic texts: random words between shared phrases (spurious seed matches), plus duplicates with typos.
    rng = random.Random(8)

    def generate_words(size):
        return [f"{rng.getrandbits(16):x}" for _ in range(size)]

    phrases = [generate_words(4) for _ in range(2_000)]
    token_lists = [
        [word for _ in range(20) for word in generate_words(20) + rng.choice(phrases)]
        for _ in range(400)
    ]
    passage = generate_words(70)
    token_lists[5], token_lists[150], token_lists[300] = (
        passage[:45],
        passage[25:],
        passage,
    )
    edited_copies = [
        ["typo" if pos % 10 == 5 else word for pos, word in enumerate(tokens)]
        for tokens in (token_lists[0], passage)
    ]
    texts = [" ".join(tokens) for tokens in [*token_lists, *edited_copies, passage]]

    monkeypatch.setattr(word_links, "BLOCK_BITS", 16)
    monkeypatch.setattr(word_links, "MIN_PASS_ROWS", 1)
    monkeypatch.setattr(parcels, "GROUP_ROWS", 500)
    monkeypatch.setattr(substring_dedup, "prompt_shuffle_cleanup", nullcontext)
    with shuffle_bytes(spark) as shuffle_sizes:
        result = sorted(
            substring_dedup.remove_repeated_passages(
                create_documents_df(spark, enumerate(texts))
            ).collect()
        )
    assert [row.text for row in result] == [*texts[:400], "", "", ""]
    assert [row.removed_passages[0].source_doc_id for row in result[400:]] == [
        0,
        300,
        300,
    ]
    assert max(shuffle_sizes.values()) < 1.5 * sum(map(len, texts))


def test_periodic_text_materializes_bounded_rows_per_document(spark, monkeypatch):
    # Synthetic texts: 1,200 words repeating a 2- or 12-word pattern, wrapped in unique tokens.
    patterns = [["tick", "tock"], [f"w{n}" for n in range(12)]]
    bodies = [" ".join(pattern * (1_200 // len(pattern))) for pattern in patterns] * 10
    texts = [f"<{n} {body} {n}>" for n, body in enumerate(bodies)]
    row_counts = Counter()

    def materialize_and_count(df, label):
        df = materialize(df, label)
        row_counts[label] += df.count()
        return df

    monkeypatch.setattr(substring_dedup, "materialize", materialize_and_count)
    result = sorted(
        substring_dedup.remove_repeated_passages(
            create_documents_df(spark, enumerate(texts))
        ).collect()
    )
    assert [row.text for row in result] == [
        *texts[:2],
        *(f"<{n} {n}>" for n in range(2, 20)),
    ]
    assert [row.removed_passages for row in result[2:]] == [
        [(1, 1_200, n % 2, 1.0)] for n in range(2, 20)
    ]
    assert max(
        row_counts[label] for label in ("chains", "lone-anchors", "alignments")
    ) <= 2 * len(texts)
