"""Probability calibration and conformal prediction sets for binary classifier scores."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.labels import first_match, recode
from tallyforge.functions.names import ColumnOrName, as_column
from tallyforge.functions.numbers import count_or_zero, is_finite
from tallyforge.operators.percentiles import summarise_columns
from tallyforge.plans.concurrency import run_together
from tallyforge.plans.workspace import materialize

_MAX_ITERATIONS = 100
# Newton's method converges quadratically, so any steps after one this small are negligible.
_STEP_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Sigmoid:
    """The calibration function ``1 / (1 + exp(-(slope * score + intercept)))``."""

    slope: float
    intercept: float

    def probability(self, score: ColumnOrName) -> Column:
        """Return the calibrated probability of class 1."""
        return 1 / (1 + F.exp(-(as_column(score) * self.slope + self.intercept)))


class SigmoidFit(NamedTuple):
    """The result of Platt scaling.

    With fewer than two distinct scores the slope cannot be estimated, and the sigmoid is constant
    at the smoothed positive rate.
    """

    sigmoid: Sigmoid
    has_slope: bool


class _Objective(NamedTuple):
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_sigmoid(df: DataFrame, score: str, label: str) -> SigmoidFit:
    """Fit Platt scaling (Platt, 1999) on the rows with a finite score and a label of 0 or 1.

    Targets are smoothed away from 0 and 1, which keeps the fit finite without regularisation.
    Rows are counted per distinct score once; each Newton step is then one aggregation over the counts.
    """
    return _fit_from_counts(_count_scores(df, score, label))


def compute_reliability_curve(
    df: DataFrame,
    score: str,
    label: str,
    id_column: str,
    *,
    n_folds: int = 5,
    n_bins: int = 20,
) -> DataFrame:
    """Compute a cross-validated reliability curve for raw and calibrated scores in [0, 1].

    A row's fold is its integer ``id_column`` modulo ``n_folds``. Each row is calibrated with a sigmoid
    fitted on the other folds, or keeps its raw score if that fit has no slope. ``bin`` k covers
    ``(k / n_bins, (k + 1) / n_bins]``, and bin 0 also includes 0. Each bin reports ``n_rows``,
    ``positive_share``, and the mean and Brier score of both the raw and calibrated scores. All
    metrics except ``n_rows`` are null for an empty bin.
    """
    counts_df = _count_scores(
        df, score, label, F.pmod(as_column(id_column), n_folds).alias("fold")
    )
    raw_score, fold, n, n_positive = (
        F.col(name) for name in ("score", "fold", "n", "ones")
    )
    fits = run_together(
        df.sparkSession,
        [
            partial(_fit_from_counts, counts_df.filter(fold != k))
            for k in range(n_folds)
        ],
    )
    calibrated_by_fold = {
        k: fit.sigmoid.probability(raw_score)
        for k, fit in enumerate(fits)
        if fit.has_slope
    }
    probabilities = {
        "score": raw_score,
        "calibrated": recode(fold, calibrated_by_fold, default=raw_score),
    }

    totals = {
        "positive_share": n_positive,
        **{f"mean_{name}": n * p for name, p in probabilities.items()},
        **{
            f"brier_{name}": n_positive * (1 - p) ** 2 + (n - n_positive) * p**2
            for name, p in probabilities.items()
        },
    }
    bin_index = first_match(
        ((raw_score <= (k + 1) / n_bins, k) for k in range(n_bins)), default=n_bins - 1
    )
    all_bins_df = df.sparkSession.range(0, n_bins, numPartitions=1).select(
        F.col("id").cast("int").alias("bin")
    )
    binned_df = counts_df.withColumn("bin", bin_index).unionByName(
        all_bins_df, allowMissingColumns=True
    )
    means = ((F.sum(total) / F.sum(n)).alias(name) for name, total in totals.items())
    return binned_df.groupBy("bin").agg(count_or_zero(F.sum(n)).alias("n_rows"), *means)


def compute_conformal_cutoff(
    df: DataFrame, score: str, label: str, *, coverage: float = 0.9
) -> float:
    """Return the maximum nonconformity score at which a class is included in a prediction set.

    Nonconformity is ``score`` for class 0 and ``1 - score`` for class 1. The cutoff is the
    ``ceil(coverage * (n + 1))``-th smallest true-class nonconformity among the labelled rows, or 1 if
    there are too few. Prediction sets for new rows then contain the true class with probability at
    least ``coverage``.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"coverage must lie between 0 and 1, got {coverage}")

    def get_cutoff_index(_: float, n: int) -> int:
        return math.ceil(Fraction(str(coverage)) * (n + 1)) - 1

    nonconformity = F.when(as_column(label) == 0, _nonconformity_score(score, 0)).when(
        as_column(label) == 1, _nonconformity_score(score, 1)
    )
    summary = summarise_columns(
        df.select(nonconformity.alias("miss")),
        ["miss"],
        [100 * coverage],
        locate=get_cutoff_index,
    )
    (cutoff,) = summary["miss"].percentiles.values()
    return 1.0 if cutoff is None else cutoff


def with_prediction_sets(df: DataFrame, score: str, cutoff: float) -> DataFrame:
    """Add ``cutoff``, ``includes_0`` and ``includes_1``. A prediction set may contain both classes or neither."""
    return df.withColumns(
        {
            "cutoff": F.lit(cutoff),
            **{
                f"includes_{c}": _nonconformity_score(score, c) <= cutoff
                for c in (0, 1)
            },
        }
    )


def _nonconformity_score(score: str, label: int) -> Column:
    return 1.0 - as_column(score) if label else as_column(score)


def _count_scores(df: DataFrame, score: str, label: str, *keys: Column) -> DataFrame:
    valid_df = df.filter(is_finite(score) & as_column(label).isin(0, 1))
    aggregates = [
        F.count("*").alias("n"),
        F.count_if(as_column(label) == 1).alias("ones"),
    ]
    return materialize(
        valid_df.groupBy(*keys, as_column(score).alias("score")).agg(*aggregates),
        "score-counts",
    )


def _fit_from_counts(counts: DataFrame) -> SigmoidFit:
    n, n_positive, min_score, max_score = counts.agg(
        F.sum("n"), F.sum("ones"), F.min("score"), F.max("score")
    ).first()
    n_positive, n_negative = n_positive or 0, (n or 0) - (n_positive or 0)
    prior_log_odds = math.log((n_positive + 1) / (n_negative + 1))
    if min_score == max_score:
        return SigmoidFit(Sigmoid(0.0, prior_log_odds), has_slope=False)

    # Rescale scores to [-1, 1] so the Newton steps are well conditioned at any input scale.
    midpoint = (max_score + min_score) / 2
    half_range = (max_score - min_score) / 2
    targets = F.col("ones") * ((n_positive + 1) / (n_positive + 2)) + (
        F.col("n") - F.col("ones")
    ) / (n_negative + 2)
    scaled_df = counts.select(
        ((F.col("score") - midpoint) / half_range).alias("x"),
        "n",
        targets.alias("goals"),
    )
    slope, intercept = _minimise_newton(
        scaled_df, np.array([0.0, prior_log_odds])
    ).tolist()
    return SigmoidFit(
        Sigmoid(slope / half_range, intercept - slope * midpoint / half_range),
        has_slope=True,
    )


def _minimise_newton(df: DataFrame, initial_params: np.ndarray) -> np.ndarray:
    """Minimise the loss with Newton's method, halving any step that increases it."""
    params = initial_params
    objective = _evaluate_objective(df, initial_params)
    step = np.linalg.solve(objective.curvature, -objective.gradient)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(step).max() <= _STEP_TOLERANCE * max(1.0, np.abs(params).max()):
            return params + step
        trial = _evaluate_objective(df, params + step)
        # Allow for floating-point error, which masks real improvements near the minimum.
        if trial.loss <= objective.loss * (1 + 1e-12):
            params, objective = params + step, trial
            step = np.linalg.solve(objective.curvature, -objective.gradient)
        else:
            step = step / 2
    raise ArithmeticError(f"the sigmoid did not converge in {_MAX_ITERATIONS} passes")


def _evaluate_objective(df: DataFrame, params: np.ndarray) -> _Objective:
    slope, intercept = params.tolist()
    x = F.col("x")
    n = F.col("n")
    targets = F.col("goals")
    logit = x * slope + intercept
    p = Sigmoid(slope, intercept).probability(x)
    softplus = F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit)))
    residual = n * p - targets
    weight = n * p * (1 - p)
    terms = [
        n * softplus - targets * logit,
        residual * x,
        residual,
        weight * x * x,
        weight * x,
        weight,
    ]
    loss, *gradient, hess_00, hess_01, hess_11 = df.agg(*map(F.sum, terms)).first()
    return _Objective(
        loss, np.array(gradient), np.array([[hess_00, hess_01], [hess_01, hess_11]])
    )
