"""Tests for sigmoid calibration convergence and conformal prediction coverage."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyforge.jobs.cases import calibration_reliability, sigmoid_calibration
from tallyforge.models.calibration import compute_conformal_cutoff, fit_sigmoid
from tallyforge.sources.local import create_dataframe
from tests.support import add_parquet_file, assert_same_rows, collect_rows, run_sql


def assert_at_minimum(scores, labels, slope, intercept):
    """Assert that the gradient is zero for both intercept and slope. The loss is convex, so this is its minimum."""
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    residuals = 1 / (1 + np.exp(-(slope * scores + intercept))) - targets
    standardized = (scores - scores.mean()) / scores.std()
    assert [residuals.mean(), (residuals * standardized).mean()] == pytest.approx(
        [0, 0], abs=1e-10
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_calibrates_all_cases_with_valid_scores(spark, request, folder):
    folder = request.getfixturevalue(folder)
    sql = "SELECT case_id, screen_score, target_class FROM labelled_cases WHERE isfinite(screen_score)"
    valid_rows = [row for row in run_sql(sql, folder)[1] if 0 <= row[1] <= 1]

    result = sigmoid_calibration(spark, folder)

    _, _, slope, intercept = result.first()
    assert_at_minimum(
        *np.array([row[1:] for row in valid_rows if row[2] in (0, 1)]).T,
        slope,
        intercept,
    )
    expected = [
        (case_id, 1 / (1 + math.exp(-slope * x - intercept)), slope, intercept)
        for case_id, x, _ in valid_rows
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("scores", "labels"),
    [
        pytest.param(np.linspace(0, 1, 2000), np.arange(2000) >= 1990, id="separable"),
        pytest.param(np.linspace(0, 1, 50), np.zeros(50), id="one class"),
        pytest.param(np.array([0.2, 0.9]), np.array([1, 0]), id="two rows"),
        pytest.param(
            np.linspace(-1e6, 1e6, 90),
            np.arange(90) % 7 > np.arange(90) / 15,
            id="wide scale",
        ),
        pytest.param(
            np.append(np.linspace(0, 1e-4, 500), 1),
            np.arange(501) > 300,
            id="one far score",
        ),
    ],
)
def test_fit_sigmoid_converges_on_edge_cases(spark, scores, labels):
    labels = labels.astype(int)

    sigmoid, has_slope = fit_sigmoid(
        create_dataframe(spark, {"score": scores, "label": labels}), "score", "label"
    )

    assert has_slope
    assert_at_minimum(scores, labels, sigmoid.slope, sigmoid.intercept)


def test_constant_training_score_returns_nulls(spark, tmp_path, empty_dir):
    rows = [(1, 0.4, 0), (2, 0.4, 1), (3, 0.9, None)]
    add_parquet_file(
        tmp_path,
        "labelled_cases",
        [{"case_id": k, "screen_score": x, "target_class": y} for k, x, y in rows],
    )

    assert_same_rows(
        sigmoid_calibration(spark, str(tmp_path)),
        [(case_id, None, None, None) for case_id in (1, 2, 3)],
    )
    assert sigmoid_calibration(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("n", [8, 9, 10, 19, 4999, 5009, 50_000])
def test_conformal_cutoff_matches_order_statistic(spark, n):
    rng = np.random.default_rng(n)
    scores = rng.random(n)
    labels = rng.integers(0, 2, n)
    nonconformity_scores = [*np.sort(np.where(labels == 1, 1 - scores, scores)), 1.0]

    cutoff = compute_conformal_cutoff(
        create_dataframe(spark, {"score": scores, "label": labels}), "score", "label"
    )

    assert cutoff == nonconformity_scores[(9 * (n + 1) + 9) // 10 - 1]


def reference_calibration(train_scores, train_labels, scores):
    if len(set(train_scores)) < 2:
        return scores
    n_pos = train_labels.sum()
    n_neg = (1 - train_labels).sum()
    targets = np.where(train_labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    design = np.column_stack([train_scores, np.ones(len(targets))])
    coefficients = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ coefficients))
        coefficients -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design, design.T @ (p - targets)
        )
    return 1 / (1 + np.exp(-coefficients[0] * scores - coefficients[1]))


def test_reliability_matches_out_of_fold_calibration(spark, any_dir):
    sql = """
        SELECT (case_id % 5 + 5) % 5, screen_score, target_class FROM labelled_cases
        WHERE screen_score + 0 BETWEEN 0 AND 1 AND target_class IN (0, 1)
    """
    folds, scores, labels = np.array(run_sql(sql, any_dir)[1]).reshape(-1, 3).T
    calibrated = np.empty(len(scores))
    for in_fold in (folds == fold for fold in range(5)):
        calibrated[in_fold] = reference_calibration(
            scores[~in_fold], labels[~in_fold], scores[in_fold]
        )

    result = sorted(collect_rows(calibration_reliability(spark, any_dir)))

    bins = np.searchsorted(np.arange(1, 21) / 20, scores)
    metrics = np.array(
        [labels, scores, calibrated, (scores - labels) ** 2, (calibrated - labels) ** 2]
    )
    assert len(result) == 20
    for bin_index, row in enumerate(result):
        bin_metrics = metrics[:, bins == bin_index]
        means = bin_metrics.mean(axis=1) if bin_metrics.size else [None] * 5
        assert row == pytest.approx((bin_index, bin_metrics.shape[1], *means), abs=1e-9)


def test_fold_falls_back_to_raw_scores_when_slope_cannot_be_fitted(spark, tmp_path):
    rows = [(0, 0.5, 1), (1, 0.5, 0), (-3, 0.0, 1), (2, 0.05, 0)]
    columns = ("case_id", "screen_score", "target_class")
    add_parquet_file(
        tmp_path,
        "labelled_cases",
        [dict(zip(columns, row, strict=True)) for row in rows],
    )

    first_bin_df = calibration_reliability(spark, str(tmp_path)).filter("bin = 0")

    assert_same_rows(first_bin_df, [(0, 2, 0.5, 0.025, 0.025, 0.50125, 0.50125)])
