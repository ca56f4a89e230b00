"""Tests for train/test splits, text features and classifier performance on held-out data."""

from __future__ import annotations

import logging
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyforge.jobs import cases, mail
from tallyforge.models import boosting, text_classifier
from tallyforge.models.boosting import BoostingSettings, CalibratedTrees
from tallyforge.models.evaluation import class_report, compute_confusion_counts
from tallyforge.models.examples import training_examples
from tallyforge.models.sampling import (
    bounded_sample,
    data_split,
    generate_labelled_data,
)
from tallyforge.models.text_classifier import TextClassifier
from tallyforge.sources.tables import CASE_FEATURES, read_table
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    collect_rows,
    run_sql,
)

SMALL_BOOSTING_SETTINGS = BoostingSettings(n_trees=3)


def area_under_curve(scored_pdf):
    ranks = scored_pdf.probability.rank()
    is_positive = scored_pdf.target_class == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_split_keeps_ratio_across_subsets_and_writes_both_tables(spark, tmp_path):
    tables_dir = data_dir("sf0.01")
    cases_df = read_table(spark, tables_dir, "labelled_cases")

    result = cases.train_test_split(spark, tables_dir, str(tmp_path))

    pdf = cases_df.join(result, "case_id").toPandas()
    for subset in (
        pdf,
        pdf[pdf.target_class == 1],
        pdf[pdf.case_id % 2 == 0],
        pdf.nsmallest(1500, "case_id"),
    ):
        assert (subset.data_split == "test").mean() == pytest.approx(
            0.2, abs=4 * math.sqrt(0.16 / len(subset))
        )
    for split in ("train", "test"):
        expected_df = cases_df.join(
            result.where(F.col("data_split") == split), "case_id", "left_semi"
        )
        assert_same_rows(spark.read.parquet(str(tmp_path / split)), expected_df)


def test_split_depends_only_on_id_and_seed(spark):
    def assign_splits(ids_df, seed=42):
        return set(collect_rows(ids_df.select("id", data_split("id", seed=seed))))

    assert assign_splits(spark.range(100, 400).repartition(7)) < assign_splits(
        spark.range(1000)
    )
    assert assign_splits(spark.range(100), seed=1) != assign_splits(spark.range(100))


def test_synthetic_data_is_uniform_independent_and_deterministic(spark):
    synthetic_df = cases.random_labelled_table(spark, data_dir("sf0.1"))

    pdf = synthetic_df.toPandas().set_index("case_id")
    std_error = 1 / math.sqrt(len(pdf))
    assert list(pdf.mean()) == pytest.approx([0.5] * 10 + [0.1], abs=1.5 * std_error)
    assert pdf[CASE_FEATURES].stack().between(0, 1, inclusive="left").all()
    assert np.abs(pdf.corr().to_numpy() - np.eye(11)).max() <= 5 * std_error
    regenerated_df = generate_labelled_data(
        spark.range(1, 50), "id", CASE_FEATURES, "target_class"
    )
    assert_same_rows(regenerated_df, synthetic_df.where("case_id BETWEEN 1 AND 49"))


def test_hashed_counts_are_additive_and_ignore_word_order(spark, tmp_path):
    # Synthetic emails.
    bodies = [
        "a b  A",
        "A  b a",
        "c\td",
        "a b  A c\td",
        "",
        " ".join(f"word{n}" for n in range(1000)),
        None,
    ]
    add_parquet_file(
        tmp_path,
        "emails",
        [{"email_id": i, "body": body} for i, body in enumerate(bodies)],
    )

    _, n_words, counts = zip(
        *sorted(collect_rows(mail.email_hashed_features(spark, str(tmp_path)))),
        strict=True,
    )

    counts = np.array(counts)
    assert counts.shape == (6, 200) and list(counts.sum(axis=1)) == list(n_words) == [
        4,
        4,
        1,
        5,
        1,
        1000,
    ]
    assert (counts[0] == counts[1]).all() and (counts[0] + counts[2] == counts[3]).all()
    assert np.count_nonzero(counts[5]) >= 180


def test_spam_classifier_is_accurate_on_test_set(spark, tmp_path, caplog):
    sql = "SELECT email_id, folder, body FROM emails WHERE folder IN ('spam', 'non_spam') AND body IS NOT NULL"
    _, emails = run_sql(sql, data_dir("sf0.01"))
    for label in ("spam", "non_spam"):
        lines = [
            f"{email_id}\t{' '.join(body.splitlines())}\n"
            for email_id, folder, body in emails
            if folder == label
        ]
        (tmp_path / label).write_text("".join(lines) + "\n", encoding="utf-8")

    with caplog.at_level(logging.INFO, "tallyforge"):
        result = mail.spam_classifier(
            spark, str(tmp_path / "spam"), str(tmp_path / "non_spam")
        ).toPandas()

    assert_same_rows(
        result[["email_id", "label"]].to_numpy().tolist(),
        [(e[0], int(e[1] == "spam")) for e in emails],
    )
    test_pdf = result[result.data_split == "test"]
    accuracy = (test_pdf.label == test_pdf.prediction).mean()
    assert accuracy >= 0.88 and list(result.accuracy.unique()) == pytest.approx(
        [accuracy]
    )
    assert f"test accuracy: {accuracy:.2f}" in caplog.text


def test_text_classifier_converges_or_raises(spark, monkeypatch):
    emails_df = read_table(spark, data_dir("sf0.01"), "emails").withColumn(
        "label", F.expr("int(folder = 'spam')")
    )

    losses = TextClassifier.fit(
        emails_df, "body", "label"
    ).regression.summary.objectiveHistory

    assert (
        51 < len(losses) < text_classifier.MAX_ITERATIONS
        and losses[-5] - losses[-1] < 1e-4
    )
    monkeypatch.setattr(text_classifier, "MAX_ITERATIONS", 3)
    with pytest.raises(ArithmeticError, match="did not converge"):
        TextClassifier.fit(emails_df, "body", "label")


def test_spam_classifier_accepts_lines_without_ids(spark, tmp_path):
    # Synthetic emails.
    for label, body in (("spam", "win\tcash"), ("non_spam", "meeting notes")):
        (tmp_path / label).write_text("".join(f"{body} {i}\n" for i in range(60)))

    result = mail.spam_classifier(
        spark, str(tmp_path / "spam"), str(tmp_path / "non_spam")
    ).toPandas()

    assert result.email_id.nunique() == 120 and set(result.accuracy) == {1.0}


def test_boosted_trees_rank_and_calibrate_held_out_cases(spark, tmp_path):
    scored_df = cases.imbalanced_classifier(spark, data_dir("sf0.01"), str(tmp_path))

    result = scored_df.toPandas()
    test_pdf = result[result.data_split == "test"]
    assert area_under_curve(test_pdf) >= 0.85
    assert test_pdf.probability.mean() == pytest.approx(
        test_pdf.target_class.mean(), abs=0.03
    )
    correct_counts = [
        ((test_pdf.probability > k / 20) == test_pdf.target_class).sum()
        for k in range(21)
    ]
    assert set(result.threshold) == {np.argmax(correct_counts) / 20}
    assert (result.prediction == (result.probability > result.threshold)).all()

    confusion_matrix = pd.read_parquet(tmp_path / "confusion_matrix").sort_values(
        "target_class"
    )
    expected = pd.crosstab(test_pdf.target_class, test_pdf.prediction)
    assert (
        confusion_matrix[["predicted_0", "predicted_1"]].to_numpy().tolist()
        == expected.to_numpy().tolist()
    )
    confusion_counts = compute_confusion_counts(
        scored_df.where("data_split = 'test'"), "target_class", "prediction"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "classification_report")),
        class_report(confusion_counts),
    )


def test_model_trained_on_bounded_sample_ranks_and_calibrates_new_cases(
    spark, monkeypatch
):
    cases_df = read_table(spark, data_dir("sf0.1"), "labelled_cases")
    training_row_counts = []

    def training_examples_spy(df, *args):
        training_row_counts.append(df.count())
        return training_examples(df, *args)

    monkeypatch.setattr(boosting, "training_examples", training_examples_spy)
    bounded_settings = BoostingSettings(max_training_rows=10_000)

    scored_df = cases.boosted_scores_new_cases(
        spark, data_dir("sf0.1"), boosting=bounded_settings
    )

    result = cases_df.join(scored_df, "case_id", "left").toPandas()
    valid_pdf = result[result.screen_score.between(0, 1) & result.probability.notna()]
    assert training_row_counts == [pytest.approx(8000, abs=200)]
    assert (result.probability.notna() == result.target_class.isna()).all()
    assert valid_pdf.probability.rank().corr(valid_pdf.screen_score.rank()) >= 0.75
    assert result.probability.mean() == pytest.approx(
        result.target_class.mean(), abs=0.04
    )


def test_bounded_sample_is_independent_of_partitioning(spark):
    sample_a, sample_b = (
        collect_rows(bounded_sample(spark.range(5000, numPartitions=n), "id", 70))
        for n in (1, 9)
    )

    assert len(sample_a) == 70 and sorted(sample_a) == sorted(sample_b)


def test_no_leakage_from_test_labels_or_screening_scores(spark, sample_dir, tmp_path):
    cases_df = read_table(spark, sample_dir, "labelled_cases")
    flipped_label = F.when(
        data_split("case_id") == "test", 1 - F.col("target_class")
    ).otherwise(F.col("target_class"))
    overrides = {"target_class": flipped_label, "screen_score": F.lit(0.0)}
    add_parquet_file(
        tmp_path, "labelled_cases", cases_df.withColumns(overrides).toArrow()
    )

    original_df, altered_df = (
        cases.imbalanced_classifier(spark, str(d), boosting=SMALL_BOOSTING_SETTINGS)
        for d in (sample_dir, tmp_path)
    )

    assert_same_rows(
        altered_df.select("case_id", "probability"),
        original_df.select("case_id", "probability"),
    )


@pytest.mark.parametrize(
    ("job", "label"),
    [
        (cases.boosted_scores_new_cases, "IS NULL"),
        (cases.imbalanced_classifier, "IN (0, 1)"),
    ],
)
def test_scores_all_cases_regardless_of_feature_values(spark, any_dir, job, label):
    scored_df = job(spark, any_dir, boosting=SMALL_BOOSTING_SETTINGS).where(
        "probability BETWEEN 0 AND 1"
    )

    sql = f"SELECT case_id FROM labelled_cases WHERE target_class {label}"
    assert_matches_sql(scored_df.select("case_id"), sql, any_dir)


def test_model_save_load_round_trip_preserves_scores(spark, sample_dir, tmp_path):
    cases_df = read_table(spark, sample_dir, "labelled_cases")
    model = CalibratedTrees.fit(
        cases_df, "case_id", CASE_FEATURES, "target_class", SMALL_BOOSTING_SETTINGS
    )

    model.save(spark, str(tmp_path / "model"))

    assert_same_rows(
        CalibratedTrees.load(spark, str(tmp_path / "model")).score(cases_df),
        model.score(cases_df),
    )
