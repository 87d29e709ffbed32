"""The full analysis pipeline as a single resumable job."""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable
from functools import cache, reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starsift import files
from starsift.analysis import complaints, keywords, prepare, quality, reports, segments
from starsift.analysis.features import (
    FEATURES,
    KEY_PAIRS,
    FeatureTable,
    spearman_matrix,
)
from starsift.operators.correlation import correlation_matrix, pair_correlations
from starsift.operators.distributions import histograms, pair_density
from starsift.plans.inputs import Inputs
from starsift.scratch import new_scratch_path
from starsift.session import run_concurrently
from starsift.sources.database import Source, as_database

Value = TypeVar("Value")
LazyTable = Callable[[], DataFrame]

_OWNER_PREFIX = "_run-"


def full_analysis_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    asin: str | None = None,
) -> DataFrame:
    """Write the 13 cleaning, report, correlation, segment and text mining tables and return their row counts.

    ``source`` specifies the format, location and name of the database. ``output`` identifies a run: rerunning with
    the same folder skips completed tables and overwrites partially written ones, so use a new folder when the
    input data changes.
    """
    folder = output or new_scratch_path(spark, "analysis")
    database = as_database(source)
    _claim_output_folder(
        spark,
        folder,
        database.format,
        database.location,
        database.name,
        database.category,
        asin,
    )
    stages = _build_stages(spark, Inputs(spark, source), folder, asin)
    tables = run_concurrently(spark, lambda run_stage: run_stage(), stages.values())
    row_counts = (
        table.select(
            lit(stage).alias("stage"),
            lit(number).alias("stage_number"),
            count("*").alias("row_count"),
        )
        for number, (stage, table) in enumerate(zip(stages, tables), start=1)
    )
    return reduce(DataFrame.union, row_counts)


def _build_stages(
    spark: SparkSession, inputs: Inputs, folder: str, asin: str | None
) -> dict[str, LazyTable]:
    """Map each stage name to a lazy loader for its output table. Shared dependencies are computed only once."""
    reviews, meta = inputs.reviews(), inputs.meta()

    def get_catalog() -> DataFrame:
        return stages["prepare_catalog"]()

    get_features = _memoize(
        lambda: FeatureTable.build(reviews, get_catalog(), with_ranges=True)
    )
    get_ranges = _memoize(lambda: get_features().ranges())
    get_values = _memoize(lambda: get_features().stored_values())
    get_asin = _memoize(lambda: inputs.chosen_product(asin))
    get_stop_words = _memoize(inputs.stop_words)

    def build_and_export_reports() -> DataFrame:
        report_dfs = reports.build_all_reports(reviews, get_catalog())
        reports.export_reports(report_dfs, files.join_path(folder, "csv"))
        return reports.union_reports(report_dfs)

    def build_top_segments() -> DataFrame:
        scored_df = inputs.scored_products(segments.NUM_TOP_PRODUCTS)
        return segments.assign_segments(segments.build_scaled_features(scored_df))

    def build_segment_keywords() -> DataFrame:
        clusters_df = stages["top_product_segments"]()
        keywords_df = keywords.extract_cluster_keywords(
            clusters_df, meta, get_stop_words(), inputs.lexicon()
        )
        return keywords.with_member_lists(keywords_df, clusters_df)

    def build_feature_terms() -> DataFrame:
        return keywords.product_feature_terms(
            reviews, get_catalog(), get_stop_words(), inputs.lexicon(), get_asin()
        )

    def build_complaint_phrases() -> DataFrame:
        return complaints.count_complaint_phrases(
            complaints.get_product_complaints(reviews, meta, get_asin()),
            get_stop_words(),
        )

    computations = {
        "prepare_reviews": lambda: prepare.prepare_reviews(reviews),
        "prepare_catalog": inputs.coded_catalog,
        "catalog_null_profile": lambda: quality.catalog_null_profile(inputs.products()),
        "ranking_reports_export": build_and_export_reports,
        "feature_histograms": lambda: histograms(get_values(), get_ranges()),
        "feature_pair_density": lambda: pair_density(get_values(), get_ranges()),
        "pair_correlations": lambda: pair_correlations(get_values(), KEY_PAIRS),
        "pearson_matrix": lambda: correlation_matrix(get_values(), FEATURES),
        "spearman_matrix": lambda: spearman_matrix(get_features()),
        "top_product_segments": build_top_segments,
        "segment_keywords": build_segment_keywords,
        "product_feature_terms": build_feature_terms,
        "product_complaint_phrases": build_complaint_phrases,
    }
    stages = {
        name: _load_or_compute(spark, files.join_path(folder, name), compute)
        for name, compute in computations.items()
    }
    return stages


def _load_or_compute(spark: SparkSession, path: str, compute: LazyTable) -> LazyTable:
    """Return a lazy loader for the table at ``path`` that computes and writes it if it is missing or incomplete."""

    def load_table() -> DataFrame:
        if files.is_complete(spark, path):
            return spark.read.parquet(path)
        df = compute()
        df.write.parquet(files.reserve_output_path(spark, path), mode="overwrite")
        files.mark_complete(spark, path)
        return spark.read.schema(df.schema).parquet(path)

    return _memoize(load_table)


def _memoize(compute: Callable[[], Value]) -> Callable[[], Value]:
    """Memoize ``compute`` in a thread-safe way: the first caller runs it while the others wait for the result."""
    lock = threading.Lock()
    cached_compute = cache(compute)

    def get_value() -> Value:
        with lock:
            return cached_compute()

    return get_value


def _claim_output_folder(
    spark: SparkSession, folder: str, *parameters: str | None
) -> None:
    """Mark ``folder`` with a hash of the run parameters, raising if it holds a run with different parameters."""
    run_marker = (
        _OWNER_PREFIX + hashlib.sha256(repr(parameters).encode()).hexdigest()[:16]
    )
    if any(
        name.startswith(_OWNER_PREFIX) and name != run_marker
        for name in files.list_names(spark, folder)
    ):
        raise ValueError(
            f"{folder} holds a run with another source or product; choose a new folder."
        )
    files.mark_complete(spark, files.join_path(folder, run_marker))
