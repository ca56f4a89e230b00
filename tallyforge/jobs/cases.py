"""Jobs for imbalanced case data: classifier training and evaluation of an external service's screening scores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.models.boosting import (
    DEFAULT_BOOSTING,
    BoostingSettings,
    CalibratedTrees,
)
from tallyforge.models.calibration import (
    compute_conformal_cutoff,
    fit_sigmoid,
    compute_reliability_curve,
    with_prediction_sets,
)
from tallyforge.models.evaluation import (
    find_best_threshold,
    class_report,
    confusion_table,
    sweep_thresholds,
)
from tallyforge.models.sampling import (
    TEST,
    TRAIN,
    data_split,
    generate_labelled_data,
    split_train_test,
)
from tallyforge.operators.profile import correlation_matrix
from tallyforge.plans.workspace import resolve_output_dir
from tallyforge.sources.local import create_dataframe
from tallyforge.sources.outputs import deliver
from tallyforge.sources.tables import CASE_FEATURES, read_table

LABEL_COLUMN = "target_class"
SCORE_COLUMN = "screen_score"

log = logging.getLogger(__name__)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations over complete cases to identify redundant features."""
    return correlation_matrix(
        _read_cases(spark, data_dir), CASE_FEATURES, count="n_cases"
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Write a deterministic split of the cases to ``train`` and ``test`` tables, and return each case's assignment."""
    cases_df = _read_cases(spark, data_dir)
    train_df, test_df = split_train_test(
        cases_df, "case_id", test_share=test_share, seed=seed
    )
    deliver({TRAIN: train_df, TEST: test_df}, output_dir)
    return cases_df.select(
        "case_id",
        data_split("case_id", test_share=test_share, seed=seed).alias("data_split"),
    )


def random_labelled_table(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate synthetic cases with real IDs and random features and labels, on which no model should beat chance."""
    return generate_labelled_data(
        _read_cases(spark, data_dir), "case_id", CASE_FEATURES, LABEL_COLUMN, seed=seed
    )


def imbalanced_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train calibrated boosted trees on 80% of the labelled cases, tune the threshold on the rest, and score both splits.

    Writes the ``classification_report`` and ``confusion_matrix`` for the test set. Because the threshold
    is tuned on that set, the reported accuracy is slightly optimistic.
    """
    cases_df = (
        _read_cases(spark, data_dir)
        .filter(F.col(LABEL_COLUMN).isin(0, 1))
        .withColumn("data_split", data_split("case_id"))
    )
    model = CalibratedTrees.fit(
        cases_df.filter(F.col("data_split") == TRAIN),
        "case_id",
        CASE_FEATURES,
        LABEL_COLUMN,
        boosting,
    )
    scored_df = model.score(cases_df).select(
        "case_id", LABEL_COLUMN, "data_split", "probability"
    )

    best_threshold_df = find_best_threshold(
        scored_df.filter(F.col("data_split") == TEST), "probability", LABEL_COLUMN
    )
    best_row = best_threshold_df.first()
    log.info("chosen threshold: %.2f", best_row.threshold)
    metrics_df = create_dataframe(spark, [best_row], best_threshold_df.schema)
    confusion_df = confusion_table(metrics_df, "threshold", label=LABEL_COLUMN)
    deliver(
        {
            "classification_report": class_report(metrics_df),
            "confusion_matrix": confusion_df,
        },
        output_dir,
    )

    prediction = (F.col("probability") > best_row.threshold).cast("int")
    return scored_df.withColumns(
        {"threshold": F.lit(best_row.threshold), "prediction": prediction}
    )


def boosted_scores_new_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train calibrated boosted trees on all labelled cases, save them as ``model``, and score the unlabelled cases."""
    model_dir = f"{resolve_output_dir(spark, output_dir)}/model"
    CalibratedTrees.fit(
        _read_cases(spark, data_dir), "case_id", CASE_FEATURES, LABEL_COLUMN, boosting
    ).save(spark, model_dir)
    return score_new_cases(spark, data_dir, model_dir)


def score_new_cases(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Predict the positive-class probability for each unlabelled case using a saved model."""
    unlabelled_df = _read_cases(spark, data_dir).filter(F.col(LABEL_COLUMN).isNull())
    return (
        CalibratedTrees.load(spark, model_dir)
        .score(unlabelled_df)
        .select("case_id", "probability")
    )


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the upward-biased screening scores into probabilities, or null if they vary too little to fit a sigmoid."""
    screened_df = _read_screened_cases(spark, data_dir)
    sigmoid, has_slope = fit_sigmoid(screened_df, SCORE_COLUMN, LABEL_COLUMN)
    output_columns = {
        "probability": sigmoid.probability(SCORE_COLUMN),
        "slope": sigmoid.slope,
        "intercept": sigmoid.intercept,
    }
    return screened_df.select(
        "case_id",
        *(
            F.when(F.lit(has_slope), value).alias(name)
            for name, value in output_columns.items()
        ),
    )


def calibration_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate screening score calibration on held-out cases with a 20-bin reliability curve."""
    return compute_reliability_curve(
        _read_screened_cases(spark, data_dir), SCORE_COLUMN, LABEL_COLUMN, "case_id"
    ).withColumnRenamed("n_rows", "n_cases")


def conformal_prediction_sets(
    spark: SparkSession, data_dir: str, coverage: float = 0.9
) -> DataFrame:
    """Build conformal prediction sets for screened cases that include the true class at the target ``coverage`` rate."""
    screened_df = _read_screened_cases(spark, data_dir)
    prediction_sets_df = with_prediction_sets(
        screened_df,
        SCORE_COLUMN,
        compute_conformal_cutoff(
            screened_df, SCORE_COLUMN, LABEL_COLUMN, coverage=coverage
        ),
    )
    return prediction_sets_df.select("case_id", "cutoff", "includes_0", "includes_1")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts for the screening scores at 21 thresholds, and flag the most accurate threshold."""
    return sweep_thresholds(
        _read_screened_cases(spark, data_dir), SCORE_COLUMN, LABEL_COLUMN
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 at the best screening threshold, since accuracy hides minority-class errors."""
    return class_report(
        find_best_threshold(
            _read_screened_cases(spark, data_dir), SCORE_COLUMN, LABEL_COLUMN
        )
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for the screening scores at the best threshold."""
    return confusion_table(
        find_best_threshold(
            _read_screened_cases(spark, data_dir), SCORE_COLUMN, LABEL_COLUMN
        ),
        "threshold",
        label=LABEL_COLUMN,
    )


def _read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_cases")


def _read_screened_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cases with a valid screening score. Failed screenings are recorded as null, NaN or -1."""
    return _read_cases(spark, data_dir).filter(F.col(SCORE_COLUMN).between(0, 1))
