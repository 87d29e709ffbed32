"""Test that packing preserves all tokens, respects capacity and uses a near-optimal number of sequences."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.frames import create_literal_df
from starsift.llm import jobs, packing
from starsift.llm.bin_packing import optimise_configurations, pack_lengths
from tests.comparison import rows
from tests.llm.corpora import (
    with_extra_columns,
    collect_with_clutter,
    create_documents_df,
    make_edge_case_rows,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return jobs.get_vocabulary_path(jobs.WORD_VOCABULARY)


@pytest.fixture(scope="module", params=[jobs.WORD_VOCABULARY, "byte_bpe_50k.json"])
def encoder(request):
    return packing.TextEncoder(
        Tokenizer.from_file(str(jobs.get_vocabulary_path(request.param)))
    )


def compute_reference_chunks(tokenizer_file, records, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    for doc_id, text in records:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def pack_reference_sequences(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(chunks, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=300), st.integers(1, 12))
def test_bins_are_nonempty_and_within_capacity(lengths, num_groups):
    loads = np.bincount(pack_lengths(np.array(lengths), 60, num_groups), lengths)
    assert 0 < loads.min() and loads.max() <= 60


def test_configurations_are_optimal_on_best_fit_decreasing_worst_case():
    # Best-fit decreasing uses 11/9 of the optimal bin count on this input.
    sizes = np.array([510, 270, 260, 230])
    demand = np.array([600, 600, 600, 1200])
    configurations, bin_counts = optimise_configurations(sizes, demand, 1000)
    assert (configurations @ sizes <= 1000).all()
    assert bin_counts @ configurations == pytest.approx(
        demand, abs=0.01
    ) and bin_counts.sum() == pytest.approx(900, abs=0.51)


def test_grouping_finds_triples_that_best_fit_alone_misses():
    # Best fit pairs up the items of length 40 and needs 350 bins.
    assert pack_lengths(np.repeat([40, 30], [300, 600]), 100).max() + 1 == 300


def test_bin_count_is_near_lower_bound_for_mixed_lengths():
    lengths = (
        np.random.default_rng(1).lognormal(6.3, 0.9, 30_000).astype(int) % 2048 + 1
    )
    assert pack_lengths(lengths, 2048).max() + 1 <= 1.0005 * lengths.sum() / 2048


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.text("aJ\u030cÉ,Σ '\n\x1c\x85\xa0́st1."), min_size=1, max_size=4
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(encoder, texts):
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder(pa.array(texts, pa.string())).to_pylist()
    ]
    assert actual == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_rows_round_trip_through_sequences(
    spark, tokenizer_file, as_if_large
):
    chunks_df = packing.tokenize_and_chunk(
        with_extra_columns(create_documents_df(spark, make_edge_case_rows())),
        tokenizer_file,
        100,
    )
    packed_df = packing.pack_pieces(chunks_df, 100, pieces_per_lot=200)
    packed_rows = collect_with_clutter(packed_df)
    sequences = dict(rows(packing.assemble_sequences(packed_df), "sequence_id", "ids"))
    assert pack_reference_sequences(packed_rows, 100) == {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    }
    unpacked_chunks = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            row.length,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in packed_rows
    )
    assert unpacked_chunks == Counter(
        compute_reference_chunks(tokenizer_file, make_edge_case_rows(), 100)
    )


def test_invalid_lengths_have_null_offsets(spark):
    packed_df = packing.pack_pieces(
        create_literal_df(spark, [(None,), (0,), (11,), (10,)], "length int"), 10
    )
    assert dict(rows(packed_df, "length", "offset")) == {
        None: None,
        0: None,
        11: None,
        10: 0,
    }


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    packed_df = packing.pack_pieces(
        packing.tokenize_and_chunk(create_documents_df(spark, []), tokenizer_file)
    )
    assert packed_df.collect() == packing.assemble_sequences(packed_df).collect() == []


def test_job_sequence_count_is_near_optimal(spark, small_shop, tokenizer_file):
    packed_rows = jobs.packed_sequences(spark, small_shop).collect()
    expected = compute_reference_chunks(
        tokenizer_file, rows(jobs.read_table(spark, small_shop), "doc_id", "text"), 2048
    )
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    sequence_lengths = pack_reference_sequences(packed_rows, 2048)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 2048) + 1
