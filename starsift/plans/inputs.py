"""Source and derived tables shared across jobs."""

from __future__ import annotations

import logging
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starsift.analysis import prepare, segments, totals
from starsift.analysis.complaints import get_most_reviewed_asin
from starsift.analysis.features import FeatureTable
from starsift.analysis.prepare import CleaningProfile
from starsift.frames import create_literal_df
from starsift.operators.tokens import StopWords
from starsift.schemas import TAG_LEXICON
from starsift.sources.database import (
    Source,
    as_database,
    has_collection,
    read_collection,
)

_log = logging.getLogger(__name__)


class Inputs:
    """Job inputs read from a database with one Spark session. Collections are opened on demand."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        profile: CleaningProfile = CleaningProfile.IMPUTED,
    ) -> None:
        self._spark = spark
        self._source = source
        self._profile = profile
        self.category = as_database(source).category
        self._meta = cache(lambda: read_collection(spark, source, "meta"))

    def reviews(self, spread: bool = False) -> DataFrame:
        """Read the raw reviews. Set ``spread`` to increase parallelism for expensive per-row processing."""
        return read_collection(self._spark, self._source, "reviews", spread)

    def meta(self) -> DataFrame:
        """Return the raw catalogue records."""
        return self._meta()

    def lexicon(self) -> DataFrame:
        """Return each known word's most common part-of-speech tag. Without a stored lexicon, all tags are guessed."""
        if has_collection(self._spark, self._source, "tag_lexicon"):
            return read_collection(self._spark, self._source, "tag_lexicon")
        _log.warning(
            "The database has no tag_lexicon, so every word but a number counts as a noun."
        )
        return create_literal_df(self._spark, [], TAG_LEXICON)

    def stop_words(self) -> StopWords:
        """Return the stored stop words, falling back to the built-in English list."""
        if has_collection(self._spark, self._source, "stop_words"):
            return StopWords.from_table(
                read_collection(self._spark, self._source, "stop_words")
            )
        _log.warning(
            "The database has no stop_words, so the built-in English list is used."
        )
        return StopWords.english()

    def products(self) -> DataFrame:
        """Return the latest catalogue record for each product."""
        return prepare.get_latest_products(self.meta(), self.category)

    def catalog(self) -> DataFrame:
        """Return the catalogue with the cleaning profile applied."""
        return prepare.clean_catalog(self.meta(), self._profile, self.category)

    def coded_catalog(self) -> DataFrame:
        """Return the catalogue with missing values imputed and brand codes added."""
        return prepare.prepare_catalog(self.meta(), self.category)

    def numeric_catalog(self) -> DataFrame:
        """Return the brand, price and sales rank from :meth:`catalog`, intended for repeated reads."""
        return prepare.numeric_catalog(self.meta(), self._profile, self.category)

    def product_brands(self) -> DataFrame:
        """Return the brand of each product, excluding products without one."""
        return prepare.product_brands(self.meta())

    def product_totals(self) -> DataFrame:
        """Aggregate review metrics by product."""
        return totals.product_totals(self.reviews())

    def reviewer_totals(self) -> DataFrame:
        """Aggregate review metrics by reviewer."""
        return totals.reviewer_totals(self.reviews(), self._profile)

    def brand_totals(self) -> DataFrame:
        """Aggregate catalogue and review metrics by brand."""
        return totals.brand_totals(self.product_totals(), self.catalog(), self._profile)

    def features(self, with_ranges: bool = False) -> FeatureTable:
        """Build the nine numeric features for each review."""
        return FeatureTable.build(self.reviews(), self.coded_catalog(), with_ranges)

    def scored_products(self, n: int | None) -> DataFrame:
        """Return the ``n`` most-reviewed products (all if ``None``) with review counts and a revenue score."""
        return segments.scored_products(self.reviews(), self.meta(), n, self.category)

    def chosen_product(self, asin: str | None) -> str | None:
        """Return ``asin`` if provided, otherwise the ASIN of the most-reviewed product."""
        return (
            get_most_reviewed_asin(self.reviews(), self.meta())
            if asin is None
            else asin
        )
