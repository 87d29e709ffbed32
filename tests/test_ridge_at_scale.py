"""Test ridge regression on training data that spans multiple partitions."""

import numpy as np
import pytest

from starsift.models import terms


def test_ridge_with_rare_terms_converges_quickly_to_closed_form_solution(
    spark, monkeypatch
):
    rng = np.random.default_rng(9)
    num_rows = 5_000
    penalty = 0.05
    design = rng.random((num_rows, 300)) < np.geomspace(0.5, 1 / num_rows, 300)
    labels = 3 + design @ rng.normal(size=300) + rng.normal(size=num_rows)
    records = [
        (f"P{n}", float(labels[n]), np.flatnonzero(design[n]).tolist())
        for n in range(num_rows)
    ]
    hashed = spark.createDataFrame(
        records, "asin string, label double, buckets array<int>"
    )
    examples = terms.store_examples(hashed, "examples")
    centred = design - design.mean(axis=0)
    penalty_matrix = num_rows * penalty / labels.std(ddof=1) * np.eye(300)
    weights = np.linalg.solve(centred.T @ centred + penalty_matrix, centred.T @ labels)

    small_data_model = terms.fit_ridge(examples, "asin", penalty)
    monkeypatch.setattr(terms, "ROWS_PER_PARTITION", num_rows)
    large_data_model = terms.fit_ridge(examples, "asin", penalty)
    assert small_data_model.coefficients.toArray()[:300] == pytest.approx(
        weights, abs=1e-2
    )
    assert large_data_model.coefficients.toArray()[:300] == pytest.approx(
        weights, abs=1e-3
    )
    assert large_data_model.intercept == pytest.approx(
        (labels - design @ weights).mean(), abs=1e-3
    )
    assert (
        large_data_model.summary.totalIterations
        <= small_data_model.summary.totalIterations / 3
    )
