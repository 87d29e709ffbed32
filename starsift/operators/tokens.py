"""Tokenization, stop word removal, n-gram extraction and part-of-speech tagging."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    get,
    lit,
    posexplode_outer,
    sequence,
    transform,
    when,
)

from starsift.functions import text
from starsift.functions.columns import sql_in
from starsift.operators.joins import lookup_join

MAX_INLINE_STOP_WORDS = 10_000

# Penn Treebank tags for the parts of speech used in the analyses.
COMMON_NOUNS = ("NN", "NNS")
NOUNS = ("NN", "NNS", "NNP", "NNPS")
ADJECTIVES = ("JJ", "JJR", "JJS")


@dataclass(frozen=True)
class StopWords:
    """Case-sensitive stop words: a set inlined in the query plan, and a lookup table for lists too large to inline."""

    inline: frozenset[str]
    table: DataFrame | None = None

    @classmethod
    def english(cls) -> StopWords:
        """Load Spark's default English stop words."""
        return cls(frozenset(StopWordsRemover.loadDefaultStopWords("english")))

    @classmethod
    def from_table(
        cls, words: DataFrame, max_inline: int = MAX_INLINE_STOP_WORDS
    ) -> StopWords:
        """Load stop words from the ``word`` column, collecting at most ``max_inline + 1`` rows to the driver."""
        words = words.select("word").dropna()
        collected_rows = words.limit(max_inline + 1).collect()
        if len(collected_rows) > max_inline:
            return cls(frozenset(), words.distinct())
        return cls(frozenset(row.word for row in collected_rows))

    def plus(self, words: Iterable[str]) -> StopWords:
        """Return a copy with ``words`` added."""
        return StopWords(self.inline | frozenset(words), self.table)

    def remove_from(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose ``token`` is a stop word."""
        filtered = df.filter(~expr(sql_in("token", self.inline)))
        if self.table is None:
            return filtered
        return lookup_join(
            filtered, self.table.toDF("token"), "token", df.columns, "left_anti"
        ).select(*df.columns)


def with_tokens(
    documents: DataFrame, key: str, text_cols: Sequence[str], stop_words: StopWords
) -> DataFrame:
    """Replace ``text_cols`` with a ``tokens`` array that excludes stop words. ``key`` must be unique."""
    raw_tokens = documents.withColumn("tokens", text.words(*text_cols)).drop(*text_cols)
    tokenized = raw_tokens.withColumn(
        "tokens", text.remove_stopwords("tokens", stop_words.inline)
    )
    if stop_words.table is None:
        return tokenized
    words = tokenized.select(key, explode(array_distinct("tokens")).alias("word"))
    doc_stop_words = (
        lookup_join(words, stop_words.table, "word", [key])
        .groupBy(key)
        .agg(collect_list("word").alias("_stopped"))
    )
    filtered_tokens = F.filter(
        "tokens", lambda token: ~coalesce(array_contains("_stopped", token), lit(False))
    )
    return (
        tokenized.join(doc_stop_words, key, "left")
        .withColumn("tokens", filtered_tokens)
        .select(*tokenized.columns)
    )


def token_rows(tokenized: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode ``tokens`` into one ``(*keep_cols, pos, token)`` row per token."""
    # For a non-outer explode the optimiser pushes down a non-empty filter, which would tokenize every text twice.
    exploded = tokenized.select(
        *keep_cols, posexplode_outer("tokens").alias("pos", "token")
    )
    return exploded.filter(col("token").isNotNull())


def unnumbered_token_rows(
    documents: DataFrame,
    keep_cols: Sequence[str],
    text_cols: Sequence[str],
    stop_words: StopWords,
) -> DataFrame:
    """Return one ``(*keep_cols, token)`` row per token of ``text_cols``; ``keep_cols`` should include the document key.

    As positions are not needed, stop words are removed by a row filter in generated code, cutting runtime by a third.
    """
    return stop_words.remove_from(
        documents.select(*keep_cols, explode(text.words(*text_cols)).alias("token"))
    )


def distinct_token_rows(tokenized: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one ``(*keep_cols, token)`` row per distinct token in each document."""
    return tokenized.select(
        *keep_cols, explode(array_distinct("tokens")).alias("token")
    )


def phrase_rows(tokenized: DataFrame, keep_cols: Sequence[str], n: int) -> DataFrame:
    """Return one ``(*keep_cols, pos, phrase)`` row per n-gram. N-grams never cross document boundaries."""
    if n < 1:
        raise ValueError(f"A phrase needs at least one word, got {n}.")
    # Exploding the start positions keeps the work in generated code; a higher-order function is five times slower.
    last_start = array_size("tokens") - n
    exploded = tokenized.select(
        *keep_cols,
        "tokens",
        explode(when(last_start >= 0, sequence(lit(0), last_start))).alias("pos"),
    )
    phrase = concat_ws(
        " ", *[get("tokens", col("pos") + offset) for offset in range(n)]
    )
    return exploded.select(*keep_cols, "pos", phrase.alias("phrase"))


def phrase_span_rows(
    tokenized: DataFrame, keep_cols: Sequence[str], n: int
) -> DataFrame:
    """Return ``(*keep_cols, core, stretch)`` spans that cover each n-gram once, in far fewer bytes than the n-grams.

    ``core`` is an n-gram's minimizer, the smallest hash among its shorter shingles, so equal n-grams have equal cores.
    Consecutive n-grams whose minimizer is at the same position share a ``stretch``, their tokens joined by spaces.
    """
    if n < 1:
        raise ValueError(f"A phrase needs at least one word, got {n}.")
    shingle_size = n // 2 + 1
    max_extension = n - shingle_size
    num_tokens = array_size("tokens")
    starts = when(num_tokens >= n, sequence(lit(0), num_tokens - shingle_size))
    hashes = transform(
        starts,
        lambda pos: F.hash(
            *[get("tokens", pos + offset) for offset in range(shingle_size)]
        ),
    )
    hashed = tokenized.select(*keep_cols, "tokens", hashes.alias("hashes"))
    shingles = hashed.select("*", posexplode_outer("hashes").alias("pos", "core"))

    def get_extension(direction: int) -> Column:
        """Count the consecutive shingles in ``direction`` with a larger hash. On ties, the later one is larger."""
        count = lit(max_extension)
        for distance in range(max_extension, 0, -1):
            neighbour_hash = get("hashes", col("pos") + direction * distance)
            can_extend = (
                neighbour_hash > col("core")
                if direction < 0
                else neighbour_hash >= col("core")
            )
            count = when(can_extend, count).otherwise(distance - 1)
        return count

    span_length = get_extension(-1) + shingle_size + get_extension(1)
    span_text = concat_ws(
        " ", F.slice("tokens", col("pos") - get_extension(-1) + 1, span_length)
    )
    return (
        shingles.filter(span_length >= n)
        .dropna(subset="pos")
        .select(*keep_cols, "core", span_text.alias("stretch"))
    )


def tag_tokens(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``pos_tag`` from a ``(token, pos_tag)`` lexicon, falling back to a heuristic for out-of-vocabulary tokens.

    The tag depends only on the token, so where possible aggregate first and tag the counts.
    """
    joined = lookup_join(
        tokens, lexicon.select("token", "pos_tag"), "token", tokens.columns, "left"
    )
    return joined.select(
        *tokens.columns,
        coalesce("pos_tag", text.guess_pos_tag("token")).alias("pos_tag"),
    )


def filter_by_tag(tagged: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Keep the rows whose ``pos_tag`` is in ``tags``, regardless of which tagger produced it."""
    return tagged.filter(col("pos_tag").isin(list(tags)))
