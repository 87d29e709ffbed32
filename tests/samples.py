"""Sample records and small test databases. All content, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from starsift.functions.catalog import MAIN_CATEGORY
from starsift.schemas import COLLECTIONS

Record = Mapping[str, object]

STOP_WORDS = [
    {"word": word} for word in ("the", "a", "not", "is", "don't", "the", "no")
]
LEXICON = [
    {"token": token, "pos_tag": tag}
    for token, tag in {
        "blade": "NN",
        "clips": "NNS",
        "sharp": "JJ",
        "broke": "VBD",
        "The": "DT",
        "Alps": "NNPS",
    }.items()
]
BROKEN_REVIEW_LINES = [
    "",
    "null",
    "[1]",
    '{"_id": 5}',
    '{"_id": "x", "overall": "4"}',
    '{"_id": "x", "helpful": [1.5]}',
    '{"_id": "x"',
]

_FRAGMENTS = (
    *"blade Blade BLADE clips sharp broke The Alps the a not is don't No Brand Description hinge rope 3rd".split(),
    *(
        "<b>",
        "</b>",
        "<",
        ">",
        "<3",
        "<a\nhref='x'>",
        "&amp;",
        "re-made",
        "...",
        "\\",
        "\x00",
    ),
    *(
        "étui",
        "Étui",
        "e\u0301tui",
        "\U0001f3d5",
        "\uff5e",
        "\u200b",
        "\u201chinge\u201d",
    ),
    *["the hinge broke after two short days"] * 4,
)
_SEPARATORS = (" ",) * 12 + (
    "",
    "\t",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
)
_BRANDS = (
    *(
        None,
        "",
        " ",
        "No Brand",
        "Acme",
        "Acme",
        "Acme",
        "acme",
        " Acme ",
        "007",
        "#1",
        "null",
        "B &amp; C",
    ),
    *(
        'Say "hi", Ltd.',
        "back\\",
        "two\nlines",
        "car\rriage",
        "both\r\nends",
        "\uff5eWave",
        "\U0001f3d5Camp",
    ),
)
_VOTES = (
    *(
        [0, 0],
        [0, 0],
        [1, 1],
        [1, 2],
        [1, 32],
        [2, 3],
        [107, 4000],
        [0, 4],
        [9, 10],
        [5, 3],
        [3, 0],
        [-1, 2],
    ),
    *(None, [], [2], [None, 0], [None, 3], [1, None], [1, 2, 3]),
)
_RATINGS = (
    1.0,
    1.0,
    2.0,
    2.0,
    3.0,
    4.0,
    4.0,
    5.0,
    5.0,
    5.0,
    2.5,
    0.0,
    -1.0,
    12.0,
    None,
    math.nan,
)
_EDGE_CASE_TIMESTAMPS = (
    None,
    0,
    -1,
    345_599,
    345_600,
    1_706_745_599,
    1_706_745_600,
    253_402_300_799,
    253_402_300_800,
)
_CATEGORY_PATHS = (
    ["Gear", "Camp", "Tent"],
    ["Gear", "Camp"],
    ["Gear", "Water"],
    ["Gear > Camp"],
    ["Gear", None, "Tent"],
    [""],
    [],
    [None],
    None,
)


def with_ids(records: Iterable[Record]) -> list[dict]:
    """Return the records with sequential ``_id`` values, preserving any existing IDs."""
    return [{"_id": f"{i:024x}", **record} for i, record in enumerate(records)]


def make_line_records(
    lines: Iterable[str], file_name: str = "delivery", first_id: int = 0
) -> list[dict]:
    """Build landing table records from raw lines."""
    return [
        {"line_id": line_id, "file_name": file_name, "line": line}
        for line_id, line in enumerate(lines, first_id)
    ]


def create_arrow_table(name: str, records: Sequence[Record]) -> pa.Table:
    """Create an Arrow table with the named collection's schema. Missing fields are null."""
    return pa.Table.from_pylist(with_ids(records), to_arrow_schema(COLLECTIONS[name]))


def create_collection_df(
    spark: SparkSession, name: str, records: Sequence[Record]
) -> DataFrame:
    """Create a DataFrame from the result of :func:`create_arrow_table`."""
    return spark.createDataFrame(create_arrow_table(name, records), COLLECTIONS[name])


def write_database(output_dir: Path, **collections: Sequence[Record]) -> str:
    """Write a Parquet database and return its path. Omitted collections are written as empty tables."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in COLLECTIONS:
        pq.write_table(
            create_arrow_table(name, collections.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_dirty_collections() -> dict[str, list]:
    """Generate collections of dirty data, skewed toward one product, one reviewer and one duplicate group."""
    rng = random.Random(7)
    choice = rng.choice
    asins = [f"P{i:03d}" for i in range(110)] + [
        "0012",
        "12",
        "",
        " ",
        "p001",
        "\uff5e",
        "\U0001f3d5",
    ]
    reviewer_ids = [f"U{i}" for i in range(130)] + [None, "", " U1"] * 4

    def make_text() -> str | None:
        return choice(
            [None, ""]
            + [
                "".join(
                    choice(_FRAGMENTS) + choice(_SEPARATORS)
                    for _ in range(rng.randrange(25))
                )
            ]
            * 6
        )

    def make_related_asins(size_limit: int) -> list | None:
        return choice(
            [None]
            + [
                rng.choices(
                    asins + [None, "gone", "P000"] * 5, k=rng.randrange(size_limit)
                )
            ]
            * 4
        )

    def make_product() -> dict:
        rank = choice([None, 1, 1, rng.randrange(1, 3_000), rng.randrange(1, 300_000)])
        return {
            "asin": choice(asins + [None] * 4),
            "title": make_text(),
            "brand": choice(_BRANDS),
            "description": make_text(),
            "price": choice(
                [None, math.nan, 0.0, 1_017.5] + [rng.randrange(1, 4_000) / 8] * 5
            ),
            "salesRank": choice(
                [None, {}, {"Sports & Outdoors": 3}]
                + [{MAIN_CATEGORY: rank, "Toys": choice([None, 2, 9])}] * 6
            ),
            "categories": choice(
                [None] + [rng.choices(_CATEGORY_PATHS, k=rng.randrange(4))] * 5
            ),
            "related": choice(
                [None, {}]
                + [
                    {
                        "also_bought": make_related_asins(7),
                        "bought_together": make_related_asins(3),
                    }
                ]
                * 6
            ),
        }

    def make_review() -> dict:
        return {
            "asin": choice(
                ["P000", choice(asins), choice(asins + [None, "gone"] * 12)]
            ),
            "reviewerID": choice(["U0", choice(reviewer_ids), choice(reviewer_ids)]),
            "reviewerName": choice([None, "", "Sam"]),
            "helpful": choice(_VOTES),
            "overall": choice(_RATINGS),
            "summary": make_text(),
            "reviewText": make_text(),
            "unixReviewTime": choice(
                [choice(_EDGE_CASE_TIMESTAMPS)]
                + [rng.randrange(1_690_000_000, 1_710_000_000)] * 9
            ),
        }

    reviews = [make_review() for _ in range(900)]
    reviews += (
        reviews[:30]
        + [
            {
                **reviews[0],
                "asin": "P001",
                "reviewerID": "U1",
                "overall": 1.0,
                "helpful": [1, 2],
            }
        ]
        * 200
    )
    rng.shuffle(reviews)
    updates = [
        {
            "_id": f"{rng.randrange(1_090, 1_170):024x}",
            **make_review(),
            "overall": choice([1, 4.5, None]),
        }
        for _ in range(150)
    ]
    return {
        "reviews": reviews,
        "meta": [make_product() for _ in range(190)]
        + [{**make_product(), "asin": "P000", "title": "sharp blade, Blade clips"}],
        "review_lines": make_line_records(
            [json.dumps(update) for update in updates] + BROKEN_REVIEW_LINES
        ),
        "stop_words": STOP_WORDS,
        "tag_lexicon": LEXICON,
    }


def make_sparse_collections() -> dict[str, list]:
    """Build collections with no prices, sales ranks, votes, dates, or review and listing text."""
    return {
        "reviews": [
            {},
            {"asin": "A"},
            {"asin": "B", "reviewerID": "U", "overall": 5.0},
            {"asin": "B", "overall": 1.0},
        ],
        "meta": [{}, {"asin": "A", "brand": "Acme"}, {"asin": "B", "price": math.nan}],
        "tagged_sentences": [
            {"sentence_id": 1},
            {"sentence_id": 2, "tokens": ["Tent", None]},
        ],
    }
