"""Test column expressions against their plain Python equivalents."""

import datetime
import math
import re
import string
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starsift.functions import catalog, dates, numbers, reviews, text
from tests.comparison import rows
from tests.samples import create_collection_df

SPACES = "".join(
    character
    for character in map(chr, range(sys.maxunicode + 1))
    if character.isspace()
)


def evaluate(spark, data_type, values, expression):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_two_decimal_rounding_uses_exact_binary_value(spark):
    values = [n / 1000 for n in range(-2_000, 6_000)] + [
        a / b * 100 for b in range(1, 90) for a in range(b)
    ]
    values += [3.125, 2.675, 1_017.5, 123_456_789.125, 1e15 + 0.125, 1e20]
    assert evaluate(spark, "double", values, numbers.format_2dp("x")) == [
        f"{value:.2f}" for value in values
    ]
    assert evaluate(spark, "double", values, numbers.round_2dp("x")) == [
        float(f"{value:.2f}") for value in values
    ]


def test_helpful_rate_handles_valid_and_malformed_votes(spark):
    votes = [
        [1, 2],
        [0, 0],
        [3, 0],
        [None, 0],
        [5, 4],
        [1, 2, 9],
        [None, 2],
        [1, None],
        [1],
        [],
        None,
    ]
    assert (
        evaluate(spark, "array<bigint>", votes, reviews.helpful_rate("x"))
        == [50, 0, 0, 0, 125, 50] + [None] * 5
    )


def test_nan_rating_is_neither_good_nor_bad(spark):
    reviews_df = create_collection_df(
        spark,
        "reviews",
        [{"overall": value} for value in (math.nan, None, 3.0, 3.5, 2.5)],
    )
    assert rows(reviews_df.filter(reviews.is_good()), "overall") == [(3.5,)]
    assert rows(reviews_df.filter(reviews.is_bad()), "overall") == [(2.5,)]


def test_content_digests_match_iff_content_is_equal(spark):
    distinct_records = [
        {},
        {"summary": ""},
        {"reviewText": ""},
        {"summary": "a"},
        {"reviewText": "a"},
        {"overall": math.nan},
    ]
    distinct_records += [
        {"helpful": votes} for votes in ([], [None], [1, None], [None, 1])
    ] + [{"overall": 0.0}]
    duplicates = [*distinct_records, {"overall": -0.0}]
    digests_df = create_collection_df(
        spark, "reviews", distinct_records + duplicates
    ).select(reviews.content_digest())
    assert digests_df.distinct().count() == len(distinct_records)


def test_calendar_periods_are_utc(spark):
    seconds = [
        0,
        345_599,
        345_600,
        1_706_745_599,
        1_706_745_600,
        dates.MAX_EPOCH_SECONDS,
    ]
    days = [
        datetime.date(1970, 1, 1) + datetime.timedelta(seconds=value)
        for value in seconds
    ]
    mondays = [day - datetime.timedelta(day.weekday()) for day in days]
    assert evaluate(spark, "bigint", seconds, dates.week_start("x")) == mondays
    assert evaluate(spark, "bigint", seconds, dates.month_start("x")) == [
        day.replace(day=1) for day in days
    ]
    invalid_seconds = [None, -1, dates.MAX_EPOCH_SECONDS + 1, 2**63 - 1, -(2**63)]
    assert (
        evaluate(spark, "bigint", invalid_seconds, dates.month_start("x")) == [None] * 5
    )


def test_category_nodes_are_distinct_prefixes_up_to_first_null(spark):
    paths = [["a", "b"], ["a", "c"], ["d", None, "e"], [], [None], None]
    (nodes,) = evaluate(
        spark, "array<array<string>>", [paths], catalog.category_nodes("x")
    )
    assert sorted(map(tuple, nodes)) == [("a", 1), ("a > b", 2), ("a > c", 2), ("d", 1)]


def test_rank_decay_is_null_for_zero_scale(spark):
    scores = evaluate(
        spark, "double", [2.0, 0.0, None], catalog.rank_decay(lit(10.0), lit(3), "x")
    )
    assert scores == [pytest.approx(10 / math.e), None, None]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            "abZé9\U0001f3d5\u200b\u180e<<<>>>" + string.punctuation + SPACES,
            max_size=30,
        ),
        min_size=40,
    )
)
def test_tokenization_matches_python_reference(spark, texts):
    texts = [*texts, "a".join(SPACES), "<" + "x" * 50_000, "<" * 20_000 + ">"]
    plain_texts = (re.sub(text.MARKUP_PATTERN, "", value) for value in texts)
    expected = [
        "".join(char for char in value if char not in string.punctuation).split()
        for value in plain_texts
    ]
    assert evaluate(spark, "string", texts, text.words("x")) == expected


def test_stop_word_removal_is_case_sensitive_and_preserves_duplicates(spark):
    tokens = [["The", "the", "rope", "rope"]]
    assert evaluate(
        spark, "array<string>", tokens, text.remove_stopwords("x", ["the"])
    ) == [["The", "rope", "rope"]]
    assert (
        evaluate(spark, "array<string>", tokens, text.remove_stopwords("x", []))
        == tokens
    )


def test_lowercasing_and_capitalization_checks_are_ascii_only(spark):
    assert evaluate(spark, "string", ["TENT", "ÉTUI"], text.ascii_lower("x")) == [
        "tent",
        "Étui",
    ]
    tags = {"3rd": "CD", "Tent": "NNP", "Étui": "NN", "tent": "NN"}
    assert evaluate(spark, "string", tags, text.guess_pos_tag("x")) == list(
        tags.values()
    )
