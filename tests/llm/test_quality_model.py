"""Test the ordinal quality model for parameter recovery and accuracy on held-out documents."""

from __future__ import annotations

import numpy as np
import pytest

from tallyforge.llm import jobs, ordinal, quality_model
from tallyforge.llm.ordinal import SparseRows, fit_cumulative_link
from tallyforge.llm.quality_model import QualityModel
from tallyforge.models.sampling import split_train_test
from tallyforge.sources.local import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_dir, plan_of, collect_rows

RATINGS_SCHEMA = "doc_id long, grade int"


def generate_ordinal_data(n_rows, weights, thresholds):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(n_rows, len(weights)))
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=n_rows))
    return (
        SparseRows(
            np.full(n_rows, len(weights)),
            np.tile(range(len(weights)), n_rows),
            features.ravel(),
        ),
        grades,
    )


def test_fit_recovers_true_weights_and_thresholds():
    rows, grades = generate_ordinal_data(30_000, [1.5, -0.5, 0], [-2, 0.5, 1, 3])

    weights, thresholds = fit_cumulative_link(rows, 3, grades, 5, penalty=0.01)

    assert [*weights, *thresholds] == pytest.approx(
        [1.5, -0.5, 0, -2, 0.5, 1, 3], abs=0.06
    )


def test_thresholds_are_strictly_increasing_with_unobserved_grades():
    rows, grades = generate_ordinal_data(500, [1.0], [0])

    _, thresholds = fit_cumulative_link(rows, 1, 2 * grades, 4, penalty=0.01)

    assert np.isfinite(thresholds).all() and (np.diff(thresholds) > 0).all()


def test_fit_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(ordinal, "MAX_ITERATIONS", 2)
    rows, grades = generate_ordinal_data(500, [1.0], [0, 1])

    with pytest.raises(RuntimeError, match="did not settle"):
        fit_cumulative_link(rows, 1, grades, 3, penalty=0.01)


def test_grades_and_filters_held_out_documents_accurately(spark):
    docs = jobs.read_corpus_table(spark, data_dir("sf0.1"), "documents")
    train, test = split_train_test(
        jobs.derive_quality_grades(
            jobs.read_corpus_table(spark, data_dir("sf0.1"), "labels")
        ),
        "doc_id",
    )

    predictions = (
        QualityModel.fit(docs, train, 3)
        .grade(docs.join(test, "doc_id"))
        .drop("text")
        .toPandas()
    )

    retention_rates = predictions.groupby("grade").kept.mean()
    assert (predictions.expected_grade.round() == predictions.grade).mean() >= 0.95
    assert (
        retention_rates[jobs.CLEAN] >= 0.98
        and retention_rates[jobs.TOXIC] <= 0.15
        and retention_rates[jobs.JUNK] <= 0.05
    )
    assert predictions.tail_probability.mean() == pytest.approx(
        (predictions.grade == jobs.CLEAN).mean(), abs=0.03
    )


def test_job_grades_all_documents_in_one_pass_and_saves_model(
    spark, sample_dir, tmp_path
):
    predictions = jobs.quality_grades(spark, sample_dir, str(tmp_path))

    reloaded_predictions = QualityModel.load(spark, str(tmp_path)).grade(
        jobs.read_corpus_table(spark, sample_dir, "documents")
    )

    assert plan_of(predictions).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in plan_of(predictions)
    assert_same_rows(predictions, reloaded_predictions.select(predictions.columns))


@pytest.mark.parametrize(
    ("bound", "most_rows"),
    [({"max_training_rows": 7}, 7), ({"max_training_values": 300}, 15)],
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, most_rows):
    sample_sizes = []

    def fit_and_record(rows, *args):
        sample_sizes.append(len(rows.sizes))
        return fit_cumulative_link(rows, *args)

    monkeypatch.setattr(quality_model, "fit_cumulative_link", fit_and_record)
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(100)]
    )

    model = QualityModel.fit(
        docs,
        create_dataframe(
            spark, [(doc_id, doc_id % 2) for doc_id in range(100)], RATINGS_SCHEMA
        ),
        2,
        **bound,
    )

    assert 0 < sample_sizes[0] <= most_rows and model.grade(docs).count() == 100


def test_training_sample_deduplicates_documents(spark):
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(10)]
    ratings = create_dataframe(
        spark, [(doc_id, doc_id % 2) for doc_id in range(10)], RATINGS_SCHEMA
    )

    model_with_duplicates = QualityModel.fit(
        documents(spark, rows + rows[:1] * 500), ratings, 2
    )

    assert model_with_duplicates == QualityModel.fit(documents(spark, rows), ratings, 2)


def test_handles_edge_case_texts_and_ratings(spark):
    rated_rows = [
        (doc_id, f"{generate_text(doc_id, 20)} {['poor', 'fair', 'fine'][doc_id % 3]}")
        for doc_id in range(90)
    ]
    ratings = [(doc_id, doc_id % 3) for doc_id in range(90)] + [
        (None, 2),
        (1, None),
        (2, 7),
        (2, 2),
        (999, 0),
        (100, 2),
    ]
    rows = [
        *rated_rows,
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 300_000)], 100),
        rated_rows[2],
        (None, rated_rows[2][1]),
    ]
    docs = with_clashing_columns(documents(spark, rows))

    model = QualityModel.fit(docs, create_dataframe(spark, ratings, RATINGS_SCHEMA), 3)

    predictions = (
        model.grade(docs, min_grade=1)
        .select("doc_id", "score", "expected_grade", "kept")
        .toPandas()
    )
    by_id = predictions.drop_duplicates().set_index("doc_id")
    assert (
        len(predictions) == len(rows) == len(by_id) + 1
        and predictions.expected_grade.between(0, 2).all()
    )
    assert list(by_id.kept[list(range(90))]) == [doc_id % 3 > 0 for doc_id in range(90)]
    assert by_id.score[np.nan] == by_id.score[2]
    assert (
        not by_id.kept[[100, 101, 102]].any() and not by_id.score[[100, 101, 102]].any()
    )


def test_empty_training_set_predicts_uniform_distribution(spark):
    empty_df = documents(spark, [])

    model = QualityModel.fit(empty_df, create_dataframe(spark, [], RATINGS_SCHEMA), 3)

    (row,) = collect_rows(
        model.grade(documents(spark, [(1, "any text")])).select(
            "expected_grade", "tail_probability"
        )
    )
    assert row == pytest.approx((1, 1 / 3), abs=0.01)
    assert model.grade(empty_df).isEmpty()
