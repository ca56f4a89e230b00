"""Binary classifier evaluation: threshold sweep, confusion matrix and classification report.

A single pass computes the confusion counts ``tp``, ``fp``, ``fn`` and ``tn`` for all thresholds. The
matrix and the report are derived from one row of these counts without rescanning the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.literals import inline_rows
from tallyforge.functions.names import ColumnOrName, as_column
from tallyforge.functions.numbers import divide_or_zero, is_finite

_METRICS = ("precision", "recall", "f1")


def accuracy(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return an aggregate expression for the fraction of rows whose prediction equals their label."""
    return F.avg((as_column(label) == as_column(prediction)).cast("int"))


def compute_confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return one row of confusion counts for binary (0 or 1) predictions."""
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return df.agg(
        *(
            F.count_if(
                (as_column(label) == actual) & (as_column(prediction) == predicted)
            ).alias(name)
            for name, (actual, predicted) in outcomes.items()
        )
    )


def sweep_thresholds(
    df: DataFrame, score: str, label: str, *, steps: int = 20
) -> DataFrame:
    """Compute confusion counts and ``accuracy`` at each ``threshold`` ``k / steps``, from 0 to 1.

    A row is predicted positive if its score is strictly above the threshold. Only rows with a finite
    score and a label of 0 or 1 are counted. ``is_best`` flags the lowest threshold with maximum accuracy.
    """
    valid_df = df.filter(is_finite(score) & as_column(label).isin(0, 1))
    counts_above = F.array(
        *(F.count_if(as_column(score) > k / steps) for k in range(steps + 1))
    )
    class_counts = F.struct(F.count("*").alias("n"), counts_above.alias("above"))
    per_class_df = valid_df.groupBy(as_column(label).alias("truth")).agg(
        class_counts.alias("tally")
    )
    counts_df = per_class_df.selectExpr(
        "max(tally) FILTER (WHERE truth = 1) AS ones",
        "max(tally) FILTER (WHERE truth = 0) AS zeros",
    )

    def build_confusion_counts(k: Column) -> Column:
        tp = F.zeroifnull(F.get("ones.above", k))
        fp = F.zeroifnull(F.get("zeros.above", k))
        fn = F.zeroifnull("ones.n") - tp
        tn = F.zeroifnull("zeros.n") - fp
        return F.struct(tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn"))

    sweep_df = counts_df.select(
        F.transform(F.sequence(F.lit(0), F.lit(steps)), build_confusion_counts).alias(
            "all"
        )
    )
    n_correct = F.transform("all", lambda x: x.tp + x.tn)
    best_index = F.array_position(n_correct, F.array_max(n_correct)) - 1
    counts = F.col("at")
    return sweep_df.select(
        best_index.alias("best"), F.posexplode("all").alias("k", "at")
    ).select(
        "k",
        (F.col("k") / steps).alias("threshold"),
        "at.*",
        F.try_divide(
            counts.tp + counts.tn, counts.tp + counts.fp + counts.fn + counts.tn
        ).alias("accuracy"),
        (F.col("k") == F.col("best")).alias("is_best"),
    )


def find_best_threshold(
    df: DataFrame, score: str, label: str, *, steps: int = 20
) -> DataFrame:
    """Return the single row of :func:`sweep_thresholds` flagged ``is_best``."""
    return (
        sweep_thresholds(df, score, label, steps=steps)
        .filter("is_best")
        .drop("is_best")
    )


def confusion_table(
    counts_df: DataFrame, *passthrough_columns: str, label: str = "label"
) -> DataFrame:
    """Reshape a row of confusion counts into one row per true class, with ``predicted_0`` and ``predicted_1``."""
    rows = [
        {label: 0, "predicted_0": F.col("tn"), "predicted_1": F.col("fp")},
        {label: 1, "predicted_0": F.col("fn"), "predicted_1": F.col("tp")},
    ]
    return counts_df.select(inline_rows(rows), *passthrough_columns)


def class_report(counts_df: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, their macro and weighted averages, and accuracy.

    Accuracy is reported in the ``f1`` column of its own row. Division by zero yields 0.
    """
    tp, fp, fn, tn = (F.col(name) for name in ("tp", "fp", "fn", "tn"))
    metrics_df = counts_df.select(
        _compute_class_metrics(tn, fn, fp).alias("zero"),
        _compute_class_metrics(tp, fp, fn).alias("one"),
        (tp + tn).alias("correct"),
    )
    negative, positive = F.col("zero"), F.col("one")
    total = negative.support + positive.support

    def build_row(
        row_label: str, metrics: list[Column | None], support: Column
    ) -> dict[str, Column | str | None]:
        return {
            "row_label": row_label,
            **dict(zip(_METRICS, metrics, strict=True)),
            "support": support,
        }

    weighted_avgs = [
        divide_or_zero(
            negative[m] * negative.support + positive[m] * positive.support, total
        )
        for m in _METRICS
    ]
    return metrics_df.select(
        inline_rows(
            [
                build_row("0", [negative[m] for m in _METRICS], negative.support),
                build_row("1", [positive[m] for m in _METRICS], positive.support),
                build_row(
                    "accuracy",
                    [None, None, divide_or_zero(F.col("correct"), total)],
                    total,
                ),
                build_row(
                    "macro avg",
                    [(negative[m] + positive[m]) / 2 for m in _METRICS],
                    total,
                ),
                build_row("weighted avg", weighted_avgs, total),
            ]
        )
    )


def _compute_class_metrics(tp: Column, fp: Column, fn: Column) -> Column:
    return F.struct(
        divide_or_zero(tp, tp + fp).alias("precision"),
        divide_or_zero(tp, tp + fn).alias("recall"),
        divide_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
        (tp + fn).alias("support"),
    )
