"""Test byte-level BPE against tiktoken and verify lossless round trips."""

import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.frames import create_literal_df
from starsift.llm import byte_bpe, jobs
from starsift.llm.perfect_hash import MinimalPerfectHash
from tests.comparison import assert_same_rows, rows
from tests.llm.corpora import (
    with_extra_columns,
    collect_with_clutter,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(jobs.get_vocabulary_path(jobs.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def encoder(ranks):
    return byte_bpe.Encoder(ranks)


@pytest.fixture(scope="module")
def library_ids(ranks):
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return reference_encoder.encode_ordinary


@settings(deadline=None, derandomize=True)
@given(st.lists(st.binary(max_size=4), min_size=1, max_size=200, unique=True))
def test_perfect_hash_fills_each_slot_exactly_once(keys):
    assert sorted(MinimalPerfectHash(keys).slots(keys)) == list(range(len(keys)))


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.text() | st.text("ae '\n\t\x1c\x85\xa0st1.é"), max_size=4))
def test_token_ids_match_tiktoken(encoder, library_ids, texts):
    assert encoder(pa.array(texts, pa.string())).to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_pre_tokenization_matches_tiktoken_for_all_code_points():
    # In this synthetic vocabulary, ``a``, ``1`` and ``!`` merge with any byte, so the IDs reveal pre-token boundaries.
    byte_tokens = [bytes([byte]) for byte in range(256)]
    tokens = byte_tokens + [
        prefix + byte for prefix in (b"a", b"1", b"!") for byte in byte_tokens
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    # Only the first four Unicode planes contain letters, digits or whitespace.
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        prefix + prefix.join(characters[start : start + 64])
        for prefix in "a1!"
        for start in range(0, len(characters), 64)
    ]
    actual = byte_bpe.Encoder(ranks)(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids in zip(texts, actual)
        if ids != reference_encoder.encode_ordinary(text)
    ] == []


def test_full_cache_does_not_affect_token_ids(ranks, library_ids):
    small_cache_encoder = byte_bpe.Encoder(ranks)
    small_cache_encoder.merged.capacity = 10
    for text in (generate_text(1, 200), generate_text(1, 400)):
        assert small_cache_encoder(pa.array([text])).to_pylist() == [library_ids(text)]
    assert len(small_cache_encoder.merged.known) == 10


def test_matches_whole_token_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    assert byte_bpe.Encoder(ranks)(pa.array(["abc", "abcd"])).to_pylist() == [
        [256],
        list(b"abcd"),
    ]


def test_edge_case_rows_round_trip(spark, ranks, library_ids):
    encoded_df = byte_bpe.encode(
        with_extra_columns(create_documents_df(spark, make_edge_case_rows(400_000))),
        ranks,
    )
    result = collect_with_clutter(byte_bpe.decode(encoded_df, ranks))
    assert len(result) == len(make_edge_case_rows())
    for row in result:
        assert (
            row.token_ids == library_ids(row.text or "")
            and row.decoded == (row.text or "").encode()
        )


def test_invalid_token_ids_decode_to_null(spark, ranks):
    token_id_lists = [
        [ranks[b"a"]],
        [],
        None,
        [None],
        [-1],
        [ranks[b"a"], len(ranks)],
        [10**6],
    ]
    encoded_df = create_literal_df(
        spark, enumerate(token_id_lists), "number int, token_ids array<int>"
    )
    assert rows(byte_bpe.decode(encoded_df, ranks).orderBy("number"), "decoded") == [
        (b"a",),
        (b"",),
        *[(None,)] * 5,
    ]


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        byte_bpe.decode(
            byte_bpe.encode(create_documents_df(spark, []), ranks), ranks
        ).collect()
        == []
    )


def test_job_digests_match_tiktoken(spark, small_shop, library_ids):
    def build_expected_row(doc_id, text):
        ids = library_ids(text)
        joined_ids = ",".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (joined_ids, text)
            ),
        )

    expected = [
        build_expected_row(*row)
        for row in rows(jobs.read_table(spark, small_shop), "doc_id", "text")
    ]
    assert_same_rows(rows(jobs.byte_bpe_round_trip(spark, small_shop)), expected)
