"""Declared schemas of the stored collections."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_TEXT = StringType()
_INTEGER = LongType()
_NUMBER = DoubleType()


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# ``_id`` is the database ID and increases with load order. ``helpful`` is [helpful votes, total votes].
REVIEWS = _build_schema(
    _id=_TEXT,
    asin=_TEXT,
    reviewerID=_TEXT,
    reviewerName=_TEXT,
    helpful=ArrayType(_INTEGER),
    overall=_NUMBER,
    summary=_TEXT,
    reviewText=_TEXT,
    unixReviewTime=_INTEGER,
    reviewTime=_TEXT,
)

# Product catalogue. ``asin`` has no uniqueness constraint, so a product may have several rows.
META = _build_schema(
    _id=_TEXT,
    asin=_TEXT,
    title=_TEXT,
    brand=_TEXT,
    description=_TEXT,
    price=_NUMBER,
    salesRank=MapType(_TEXT, _INTEGER),
    categories=ArrayType(ArrayType(_TEXT)),
    related=MapType(_TEXT, ArrayType(_TEXT)),
    imUrl=_TEXT,
)

# Landing tables for raw lines; ``line_id`` records the arrival order.
LINES = _build_schema(line_id=_INTEGER, file_name=_TEXT, line=_TEXT)

TAGGED_SENTENCES = _build_schema(
    sentence_id=_INTEGER, tokens=ArrayType(_TEXT), pos_tags=ArrayType(_TEXT)
)
TAG_LEXICON = _build_schema(token=_TEXT, pos_tag=_TEXT)
STOP_WORDS = _build_schema(word=_TEXT)

COLLECTIONS = {
    "reviews": REVIEWS,
    "meta": META,
    "review_lines": LINES,
    "meta_lines": LINES,
    "tagged_sentences": TAGGED_SENTENCES,
    "tag_lexicon": TAG_LEXICON,
    "stop_words": STOP_WORDS,
}
