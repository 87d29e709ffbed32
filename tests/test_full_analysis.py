"""Test that the full analysis pipeline resumes after a mid-run failure."""

import pytest

from starsift import files
from starsift.plans import (
    cleaning_sql,
    full_analysis,
    rankings_sql,
    statistics_sql,
    text_mining_sql,
)
from starsift.plans.full_analysis import full_analysis_run
from tests.comparison import assert_matches_sql, connect, rows

# All stages in execution order, each mapped to the reference SQL for its output, if any.
STAGES = {
    "prepare_reviews": cleaning_sql.PREPARED_REVIEWS,
    "prepare_catalog": cleaning_sql.PREPARED_CATALOG,
    "catalog_null_profile": cleaning_sql.CATALOG_NULL_PROFILE,
    "ranking_reports_export": rankings_sql.ALL_REPORTS,
    "feature_histograms": statistics_sql.FEATURE_HISTOGRAMS,
    "feature_pair_density": statistics_sql.FEATURE_PAIR_DENSITY,
    "pair_correlations": statistics_sql.PAIR_CORRELATIONS,
    "pearson_matrix": statistics_sql.PEARSON_MATRIX,
    "spearman_matrix": statistics_sql.SPEARMAN_MATRIX,
    "top_product_segments": None,
    "segment_keywords": None,
    "product_feature_terms": text_mining_sql.PRODUCT_FEATURE_TERMS,
    "product_complaint_phrases": text_mining_sql.PRODUCT_COMPLAINT_PHRASES,
}


def test_failed_run_resumes_and_produces_expected_tables(
    spark, small_shop, unruly_shop, tmp_path, monkeypatch
):
    def fail_after_partial_write(*_):
        spark.range(3).write.parquet(
            files.reserve_output_path(spark, str(tmp_path / "pearson_matrix"))
        )
        raise RuntimeError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        patch.setattr(full_analysis, "correlation_matrix", fail_after_partial_write)
        full_analysis_run(spark, small_shop, str(tmp_path))
    completed_files = sorted(tmp_path.glob("prepare_*/*.parquet"))

    summary = rows(full_analysis_run(spark, small_shop, str(tmp_path)))

    tables = {stage: spark.read.parquet(str(tmp_path / stage)) for stage in STAGES}
    connection = connect(small_shop)
    assert summary == [
        (stage, i, df.count()) for i, (stage, df) in enumerate(tables.items(), start=1)
    ]
    assert (
        completed_files
        and sorted(tmp_path.glob("prepare_*/*.parquet")) == completed_files
    )
    for stage, reference_sql in STAGES.items():
        if reference_sql:
            assert_matches_sql(tables[stage], connection, reference_sql)
    connection.register("segments", tables["top_product_segments"].toPandas())
    assert_matches_sql(
        tables["segment_keywords"].drop("members"),
        connection,
        text_mining_sql.KEYWORDS_OF_GIVEN_SEGMENTS,
    )

    with pytest.raises(ValueError, match="another source"):
        full_analysis_run(spark, unruly_shop, str(tmp_path))
