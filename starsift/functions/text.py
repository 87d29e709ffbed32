"""Text cleaning. Case is preserved, and removed text is not replaced by a space: ``re-made`` becomes ``remade``."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat_ws,
    expr,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    transform,
    translate,
    when,
)

from starsift.functions.columns import ColumnOrName, as_column, sql_in, quoted

# HTML or XML tags, the 32 ASCII punctuation marks, and Unicode whitespace plus the four ASCII separators.
MARKUP_PATTERN = "<[^<]+?>"
PUNCTUATION_PATTERN = r"\p{Punct}+"
WHITESPACE_PATTERN = r"(?U)[\s\x1c-\x1f]+"

# Sentence boundaries, HTML entities, and the word or punctuation tokens used for part-of-speech (POS) tagging.
SENTENCE_END_PATTERN = r"(?U)(?<=[.!?])\s+|\n"
HTML_ENTITY_PATTERN = r"&#?\w+;"
WORD_OR_PUNCTUATION_PATTERN = r"(?U)\w[\w'-]*|[.,:;!?]"
PUNCTUATION_MARKS = tuple(".,:;!?")

_PRINTABLE_ASCII_PATTERN = r"\A[ -~]*+\z"


def concat_text(*cols: ColumnOrName) -> Column:
    """Concatenate the columns with a space, skipping nulls."""
    return concat_ws(" ", *cols)


def strip_markup(text: ColumnOrName) -> Column:
    """Remove HTML and XML tags, leaving entities unchanged."""
    text = as_column(text)
    return when(text.contains("<"), regexp_replace(text, MARKUP_PATTERN, "")).otherwise(
        text
    )


def strip_punctuation(text: ColumnOrName) -> Column:
    """Remove ASCII punctuation."""
    return regexp_replace(text, PUNCTUATION_PATTERN, "")


def tokenize(
    text: ColumnOrName, separator: Column | str = WHITESPACE_PATTERN
) -> Column:
    """Split the text on ``separator`` (whitespace by default) and drop empty tokens."""
    return array_remove(split(text, separator), "")


def words(*cols: ColumnOrName) -> Column:
    """Concatenate the columns, strip tags and then punctuation, and tokenise the result."""
    text = concat_text(*cols)
    # Fast path: most texts use only plain spaces, and splitting on a single character avoids regex matching.
    separator = when(text.rlike(_PRINTABLE_ASCII_PATTERN), " ").otherwise(
        WHITESPACE_PATTERN
    )
    return tokenize(strip_punctuation(strip_markup(text)), separator)


def split_sentences(*cols: ColumnOrName) -> Column:
    """Strip tags and split into sentences at column boundaries, newlines and whitespace after terminal punctuation."""
    plain_text = regexp_replace(concat_ws("\n", *cols), MARKUP_PATTERN, " ")
    return array_remove(split(plain_text, SENTENCE_END_PATTERN), "")


def tokenize_with_punctuation(sentence: ColumnOrName) -> Column:
    """Tokenise a sentence for POS tagging, keeping words intact and punctuation as separate tokens."""
    return regexp_extract_all(
        regexp_replace(sentence, HTML_ENTITY_PATTERN, " "),
        lit(WORD_OR_PUNCTUATION_PATTERN),
        0,
    )


def tokenize_sentences(*cols: ColumnOrName) -> Column:
    """Return the same tokens as :func:`words`, grouped by sentence, plus trailing ``PUNCTUATION_MARKS`` as tokens."""

    def split_trailing_punctuation(token: Column) -> Column:
        return array(
            strip_punctuation(token),
            regexp_extract(token, f"[{''.join(PUNCTUATION_MARKS)}]$", 0),
        )

    sentences = split(strip_markup(concat_ws("\n", *cols)), SENTENCE_END_PATTERN)
    return transform(
        sentences,
        lambda text: array_remove(
            flatten(transform(tokenize(text), split_trailing_punctuation)), ""
        ),
    )


def remove_stopwords(tokens_col: str, stop_words: Iterable[str]) -> Column:
    """Remove stop words from the named array column, preserving order and duplicates."""
    return expr(
        f"filter({quoted(tokens_col)}, token -> NOT {sql_in('token', stop_words)})"
    )


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    text = as_column(text)
    is_ascii = octet_length(text) == length(text)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return when(is_ascii, lower(text)).otherwise(
        translate(text, letters, letters.lower())
    )


def guess_pos_tag(token: ColumnOrName) -> Column:
    """Guess the Penn Treebank tag of an unknown word: number, proper noun if capitalised, otherwise common noun."""
    first_char = substring(token, 1, 1)
    return (
        when(first_char.between("0", "9"), "CD")
        .when(first_char.between("A", "Z"), "NNP")
        .otherwise("NN")
    )
