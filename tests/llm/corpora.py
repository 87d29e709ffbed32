"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsift.frames import create_literal_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
_FUNCTION_WORDS = "the of and to in is".split()

# Column names that collide with the operators' internal columns or require quoting.
EXTRA_COLUMN_NAMES = (
    *(
        "id",
        "digest",
        "value",
        "Result",
        "key",
        "range",
        "row",
        "node",
        "hash",
        "position",
        "others",
        "lot",
        "content",
    ),
    *("_salt", "draw", "bytes", "a.b", "back`tick"),
)


def words(seed: int, count: int) -> list[str]:
    """Generate ``count`` random words, about a quarter of which are function words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def generate_text(seed: int, count: int, words_per_line: int = 12) -> str:
    """Generate a text of ``count`` random words, split into lines."""
    tokens = words(seed, count)
    return "\n".join(
        " ".join(tokens[start : start + words_per_line])
        for start in range(0, count, words_per_line)
    )


def make_edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with null or duplicate IDs, null, empty, unusual or very long texts, and exact duplicates.

    IDs start at 9000.
    """
    return [
        *(
            (9000, None),
            (9001, ""),
            (9002, " \t\r\n\x0b\x0c"),
            (9003, "one"),
            (9004, "  One  two\n\nTHREE "),
        ),
        (
            9005,
            "É é é İ ΟΔΟΣ  no break\x1c\x85 \x00 \U0001f3d5 <|endoftext|> it's 'll 12 ３４ 场",
        ),
        *(
            (None, generate_text(9006, 70)),
            (None, generate_text(9007, 70)),
            (None, None),
            (None, None),
        ),
        *(
            (9008, generate_text(9008, 80)),
            (9008, generate_text(9008, 80)),
            (9008, generate_text(9009, 80)),
        ),
        (9010, generate_text(9010, long_text_words)),
        (9011, "z" * 20_000),
        (9012, "echo " * 3_000),
    ]


def create_documents_df(
    spark: SparkSession, records: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows."""
    return create_literal_df(spark, records, "doc_id long, text string").repartition(
        num_partitions
    )


def with_extra_columns(df: DataFrame) -> DataFrame:
    """Add a null ``source`` column and each column in ``EXTRA_COLUMN_NAMES``, with its own name as the value."""
    return df.withColumns(
        {
            "source": lit(None).cast("string"),
            **{name: lit(name) for name in EXTRA_COLUMN_NAMES},
        }
    )


def collect_with_clutter(result: DataFrame) -> list:
    """Collect ``result``, asserting that column names are unique and the ``EXTRA_COLUMN_NAMES`` columns are intact."""
    rows = result.collect()
    assert len(set(result.columns)) == len(result.columns)
    assert all(row[name] == name for row in rows for name in EXTRA_COLUMN_NAMES)
    return rows


def split_words(text: str | None, fold: bool = False) -> list[str]:
    """Split ``text`` on ASCII whitespace, lowercasing ASCII letters if ``fold`` is set."""
    return re.findall(
        r"[^ \t-\r]+", (text or "").encode().lower().decode() if fold else text or ""
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()
