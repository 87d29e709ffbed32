"""Keyword extraction for listings and reviews: tokenization and the most frequent nouns and adjectives."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sort_array,
    split,
    struct,
    try_divide,
    when,
)

from starsift.analysis.prepare import has_brand
from starsift.analysis.segments import get_products_by_keys, get_segment_members
from starsift.analysis.totals import product_totals
from starsift.functions.reviews import is_bad, is_good
from starsift.functions.text import (
    PUNCTUATION_MARKS,
    ascii_lower,
    split_sentences,
    tokenize_sentences,
    tokenize_with_punctuation,
)
from starsift.operators.joins import HotKeys
from starsift.operators.terms import collocations, count_terms, term_weights, top_terms
from starsift.operators.tokens import (
    ADJECTIVES,
    COMMON_NOUNS,
    NOUNS,
    StopWords,
    distinct_token_rows,
    filter_by_tag,
    phrase_rows,
    tag_tokens,
    unnumbered_token_rows,
    with_tokens,
)
from starsift.scratch import materialize

REVIEW_TEXT_COLUMNS = ("summary", "reviewText")
LISTING_TEXT_COLUMNS = ("title", "description")

# Words from the placeholders for missing text, added to every stop word list.
PLACEHOLDER_WORDS = ("No", "Brand", "Description")

WORD_CLOUD_SIZE = 100
PRODUCT_SCOPE = "product"

SentenceTagger = Callable[[DataFrame, Sequence[str]], DataFrame]


def tokenize_reviews(reviews: DataFrame, stop_words: StopWords) -> DataFrame:
    """Replace each review's summary and text with a ``tokens`` column."""
    return with_tokens(
        reviews, "_id", REVIEW_TEXT_COLUMNS, stop_words.plus(PLACEHOLDER_WORDS)
    )


def tokenize_listings(products: DataFrame, stop_words: StopWords) -> DataFrame:
    """Replace each product's title and description with a ``tokens`` column."""
    return with_tokens(
        products, "asin", LISTING_TEXT_COLUMNS, stop_words.plus(PLACEHOLDER_WORDS)
    )


def count_review_terms(reviews: DataFrame, stop_words: StopWords) -> DataFrame:
    """Count the ``occurrences`` of each token in the reviews."""
    return count_terms(
        unnumbered_token_rows(
            reviews, ["_id"], REVIEW_TEXT_COLUMNS, stop_words.plus(PLACEHOLDER_WORDS)
        )
    )


def count_listing_terms(
    products: DataFrame, stop_words: StopWords, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each token in the listings, overall or per group of products."""
    return count_terms(
        unnumbered_token_rows(
            products,
            ["asin", *group_by],
            LISTING_TEXT_COLUMNS,
            stop_words.plus(PLACEHOLDER_WORDS),
        ),
        group_by,
    )


def filter_by_pos_tags(
    counts: DataFrame, lexicon: DataFrame, tags: Sequence[str]
) -> DataFrame:
    """Filter token counts to tokens whose part-of-speech tag is in ``tags``."""
    return filter_by_tag(tag_tokens(counts, lexicon), tags).drop("pos_tag")


def build_review_word_cloud(
    reviews: DataFrame,
    stop_words: StopWords,
    lexicon: DataFrame,
    n: int = WORD_CLOUD_SIZE,
) -> DataFrame:
    """Return the most frequent nouns across all reviews, weighted for a word cloud."""
    return term_weights(
        filter_by_pos_tags(count_review_terms(reviews, stop_words), lexicon, NOUNS), n
    )


def find_review_collocations(
    reviews: DataFrame, stop_words: StopWords, n: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Find the most strongly associated bigrams across all reviews, for display as single terms in a word cloud."""
    return collocations(phrase_rows(tokenize_reviews(reviews, stop_words), [], 2), n)


def extract_cluster_keywords(
    segments: DataFrame,
    meta: DataFrame,
    stop_words: StopWords,
    lexicon: DataFrame,
    cluster: int | None = None,
    n: int = WORD_CLOUD_SIZE,
) -> DataFrame:
    """Return the most frequent listing nouns for one cluster or for each cluster, weighted for a word cloud."""
    counts = count_listing_terms(
        get_segment_members(segments, meta, cluster), stop_words, ["cluster"]
    )
    return term_weights(filter_by_pos_tags(counts, lexicon, NOUNS), n, ["cluster"])


def with_member_lists(keywords: DataFrame, top_segments: DataFrame) -> DataFrame:
    """Add each cluster's sorted ``members``. Only use with segments of a top-n list, which bounds the array size."""
    members = top_segments.groupBy("cluster").agg(
        sort_array(collect_list("asin")).alias("members")
    )
    return members.join(keywords, "cluster")


def extract_brand_keywords(
    products: DataFrame, stop_words: StopWords, lexicon: DataFrame, n: int = 10
) -> DataFrame:
    """Return the most frequent listing nouns for each brand, excluding missing and placeholder brands."""
    counts = count_listing_terms(products.filter(has_brand()), stop_words, ["brand"])
    return top_terms(filter_by_pos_tags(counts, lexicon, NOUNS), n, ["brand"])


def product_feature_terms(
    reviews: DataFrame,
    catalog: DataFrame,
    stop_words: StopWords,
    lexicon: DataFrame,
    asin: str | None,
    n: int = WORD_CLOUD_SIZE,
) -> DataFrame:
    """Extract one product's advertised features: the common nouns and adjectives in its listing.

    ``weighted_occurrences`` multiplies occurrences by the review count, as a proxy for buyer exposure to each term.
    """
    matches_asin = col("asin") == lit(asin)
    counts = count_listing_terms(catalog.filter(matches_asin), stop_words).withColumn(
        "asin", lit(asin).cast("string")
    )
    terms = top_terms(filter_by_pos_tags(counts, lexicon, COMMON_NOUNS + ADJECTIVES), n)
    weighted_count = (
        col("occurrences") * reviews.filter(matches_asin).agg(count("*")).scalar()
    )
    return terms.select(
        "asin",
        "place",
        "token",
        "occurrences",
        weighted_count.alias("weighted_occurrences"),
    )


def extract_contextual_feature_terms(
    products: DataFrame, stop_words: StopWords, tagger: SentenceTagger, n: int = 10
) -> DataFrame:
    """Return each product's ``n`` most frequent common nouns and adjectives, using a sentence-level POS tagger.

    Unlike a lexicon, ``tagger`` distinguishes the noun "grips" from the verb. It needs full sentences, so stop words
    are removed after tagging.
    """
    sentences = products.select(
        "asin", explode(split_sentences(*LISTING_TEXT_COLUMNS)).alias("sentence")
    )
    tagged = tagger(
        sentences.select("asin", tokenize_with_punctuation("sentence").alias("tokens")),
        ["asin"],
    )
    feature_tokens = stop_words.plus(PLACEHOLDER_WORDS).remove_from(
        filter_by_tag(tagged, COMMON_NOUNS + ADJECTIVES)
    )
    return top_terms(count_terms(feature_tokens, ["asin"]), n, ["asin"])


def extract_contextual_keywords(
    scopes: DataFrame,
    meta: DataFrame,
    stop_words: StopWords,
    tagger: SentenceTagger,
    n: int = WORD_CLOUD_SIZE,
) -> DataFrame:
    """Count listing tokens per scope. ``scopes`` holds ``(scope, asin)`` rows taken from a top-n list.

    ``kept`` counts the occurrences tagged as nouns, or as common nouns and adjectives in the ``product`` scope.
    The top ``n`` tokens per scope by that count are ranked in ``place``.
    """
    listings = scopes.join(get_products_by_keys(meta, scopes), "asin")
    tagged = tagger(
        listings.select(
            "scope", explode(tokenize_sentences(*LISTING_TEXT_COLUMNS)).alias("tokens")
        ),
        ["scope"],
    )
    is_feature = col("pos_tag").isin(*COMMON_NOUNS, *ADJECTIVES)
    is_noun = col("pos_tag").isin(*NOUNS)
    keyword_count = count_if(
        when(col("scope") == PRODUCT_SCOPE, is_feature).otherwise(is_noun)
    )
    terms = (
        stop_words.plus(PLACEHOLDER_WORDS + PUNCTUATION_MARKS)
        .remove_from(tagged)
        .groupBy("scope", "token")
    )
    counts = terms.agg(count("*").alias("occurrences"), keyword_count.alias("kept"))

    rank = row_number().over(Window.partitionBy("scope").orderBy(desc("kept"), "token"))
    members = scopes.groupBy("scope").agg(
        sort_array(collect_list("asin")).alias("members")
    )
    return members.join(
        counts.withColumn("place", when((col("kept") > 0) & (rank <= n), rank)), "scope"
    )


def compare_advertised_feature_ratings(
    reviews: DataFrame, catalog: DataFrame, stop_words: StopWords, lexicon: DataFrame
) -> DataFrame:
    """For each product and advertised feature, compare the ratings of reviews that mention it with those that do not.

    Features are the listing's common nouns and adjectives, matched after ASCII lowercasing. Each review is joined to
    a single array of its product's features, so only matching words are exploded and aggregated. Heavily reviewed
    products are salted to spread their reviews across tasks.
    """
    listing_tokens = tag_tokens(
        distinct_token_rows(tokenize_listings(catalog, stop_words), ["asin"]), lexicon
    )
    feature_tokens = filter_by_tag(listing_tokens, COMMON_NOUNS + ADJECTIVES)
    features = feature_tokens.groupBy("asin").agg(
        collect_set(ascii_lower("token")).alias("features")
    )

    rated_reviews = reviews.dropna(subset=["asin", "overall"])
    totals = materialize(
        product_totals(rated_reviews).select("asin", "ratings", "rating_sum"),
        "product-totals",
    )
    hot_keys = HotKeys.from_counts(totals.select("asin", "ratings"), "asin")

    # Tokens contain no spaces, and a space-delimited string is much smaller in the join than an array.
    words = concat_ws(" ", array_distinct("tokens")).alias("words")
    review_words = tokenize_reviews(rated_reviews, stop_words).select(
        "_id", "asin", "overall", words
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode into tokens and could trigger a broadcast.
    joined = hot_keys.join(
        hot_keys.scatter(review_words, ["_id"]), features, merge=True
    )
    mentioned_features = array_intersect(split(ascii_lower("words"), " "), "features")
    matches = joined.select(
        "asin", "overall", explode(mentioned_features).alias("feature")
    )
    mention_stats = matches.groupBy("asin", "feature").agg(
        count("*").alias("mentions"),
        count_if(is_good()).alias("good_mentions"),
        count_if(is_bad()).alias("bad_mentions"),
        F.sum("overall").alias("stars"),
    )
    return mention_stats.join(totals, "asin").select(
        *mention_stats.drop("stars").columns,
        (col("stars") / col("mentions")).alias("mention_mean"),
        try_divide(
            col("rating_sum") - col("stars"), col("ratings") - col("mentions")
        ).alias("other_mean"),
    )


def compare_terms_by_polarity(
    reviews: DataFrame, stop_words: StopWords, min_reviews: int = 10
) -> DataFrame:
    """Count good and bad reviews per token. A smoothed ``bad_lift`` above 1 means it is more likely in bad reviews."""
    labeled = reviews.filter(is_good() | is_bad()).select(
        "_id", is_good().alias("is_good"), *REVIEW_TEXT_COLUMNS
    )
    count_aggs = (
        count_if("is_good").alias("good_reviews"),
        count_if(~col("is_good")).alias("bad_reviews"),
    )
    token_counts = (
        distinct_token_rows(tokenize_reviews(labeled, stop_words), ["is_good"])
        .groupBy("token")
        .agg(*count_aggs)
    )
    frequent_tokens = token_counts.filter(
        col("good_reviews") + col("bad_reviews") >= min_reviews
    )
    good_share, bad_share = (
        (col(name) + 1) / (col("all")[name] + 2)
        for name in ("good_reviews", "bad_reviews")
    )
    with_totals = frequent_tokens.withColumn(
        "all", labeled.agg(struct(*count_aggs)).scalar()
    )
    return with_totals.withColumn("bad_lift", bad_share / good_share).drop("all")
