"""Test converting, loading, profiling and merging raw lines. The malformed and malicious inputs are synthetic."""

import ast
import gzip
import json
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from starsift.functions.catalog import MAIN_CATEGORY
from starsift.plans.steps.preparation import prepare_meta
from starsift.plans.steps.transfers import ingest_literal_lines
from starsift.sources.database import read_collection
from starsift.sources.literal_lines import literal_to_json
from tests.comparison import assert_same_rows, rows
from tests.samples import write_database

ACCEPTED_LITERALS = {
    "{'asin': '0123', 'price': 25}": {"asin": "0123", "price": 25},
    r"{u'asin': u'X5', 'title': 'caf\xe9 &amp; \d', 'brand': None,}": {
        "asin": "X5",
        "title": "café &amp; \\d",
        "brand": None,
    },
    '  {"asin": 7, "title": "it\'s", "price": "9"}': {
        "asin": 7,
        "title": "it's",
        "price": "9",
    },
    "{'box': (1, -2.5, [True]), 'price': True, 'a': {}}": {
        "box": [1, -2.5, [True]],
        "price": True,
        "a": {},
    },
    "{}": {},
}
REJECTED_LITERALS = [
    *(
        "",
        "  ",
        "...",
        "['a']",
        "{'asin': 'X7',",
        "{'a': 1} {'a': 2}",
        "{'a': 1},",
        "{1: 2}",
        "{'a': {None: 1}}",
        "{**{}}",
    ),
    *(
        f"{{'a': {value}}}"
        for value in (
            "str(1)",
            "nan",
            "null",
            "true",
            "1 + 1",
            "'ab' * 3",
            "1e999",
            "-1e999",
            "--1",
        )
    ),
    *(
        f"{{'a': {value}}}"
        for value in (
            "-True",
            "b'x'",
            "1j",
            "{1}",
            "f'x'",
            "...",
            "[" * 500 + "]" * 500,
        )
    ),
    "{'a': str(1), 'a': 1}",
]

plain_data = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=10,
)


def count_output_lines(output_dir):
    return Counter(
        line
        for file in output_dir.rglob("part-*")
        for line in file.read_text().split("\n")[:-1]
    )


def write_gzip(path, lines):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))


@settings(deadline=None, database=None)
@given(st.dictionaries(st.text(), plain_data, max_size=4))
def test_json_compatible_dicts_round_trip(record):
    assert (
        json.loads(literal_to_json(repr(record)))
        == record
        == json.loads(literal_to_json(ascii(record)))
    )


@settings(deadline=None, database=None, max_examples=2_000)
@given(
    st.lists(
        st.sampled_from([*"'{}[],: .-01\t", "'a'", "'b': ", "null", "None", "9" * 400]),
        max_size=8,
    )
)
def test_fast_path_matches_full_parser(fragments):
    # The u prefix bypasses the fast path without changing the parsed value.
    body = "".join(fragments)
    assert literal_to_json(f"{{'k': {body}}}") == literal_to_json(f"{{u'k': {body}}}")


@pytest.mark.parametrize("line", REJECTED_LITERALS, ids=lambda line: line[:24])
def test_rejects_invalid_literals(line):
    assert literal_to_json(line) is None


def parse_dump_products(spark, database):
    """Yield each dump line in ingestion order with its product fields, or ``None`` if it is not a valid dict."""

    def cast_or_none(value, *allowed_types):
        return allowed_types[0](value) if type(value) in allowed_types else None

    for _, line in sorted(
        rows(read_collection(spark, database, "meta_lines"), "line_id", "line")
    ):
        try:
            record = ast.literal_eval(line)
            rank = (record.get("salesRank") or {}).get(MAIN_CATEGORY)
        except (SyntaxError, ValueError, AttributeError):
            yield line, None
            continue
        string_fields = [
            cast_or_none(record.get(name), str)
            for name in ("asin", "title", "brand", "description")
        ]
        yield line, (
            *string_fields,
            cast_or_none(record.get("price"), float, int),
            cast_or_none(rank, int),
        )


def test_dump_line_parsing_matches_literal_eval(spark, small_shop):
    expected = [
        (*fields, None) if fields else (None,) * 6 + (line,)
        for line, fields in parse_dump_products(spark, small_shop)
    ]
    assert_same_rows(rows(ingest_literal_lines(spark, small_shop)), expected)
