"""Train a quality model on hashed text features and use it to grade and select documents.

The model is an ordinal regression (see :mod:`tallyforge.llm.ordinal`), so one score per document
gives both its expected grade and the probability of reaching any given grade.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge.functions.names import as_column
from tallyforge.functions.randomness import deterministic_uniform
from tallyforge.llm.ordinal import SparseRows, fit_cumulative_link
from tallyforge.llm.texts import text_udf, sanitise_text
from tallyforge.llm.words import WordBuffer, mix_bits
from tallyforge.sources.folders import Folder

FEATURE_BITS = 20

# Features that occur in fewer training documents would only cause overfitting.
_MIN_DOCUMENT_FREQUENCY = 5
# Chi-squared threshold, in standard deviations above the mean; the false positive rate is below 1 in 10,000.
_STANDARD_DEVIATIONS = 10
_STEM_BYTES = 6
_MODEL_FILE = "quality-model.json"


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model: the selected hashed ``features``, their ``weights``, and increasing thresholds for grades above 0."""

    features: list[int]
    weights: list[float]
    thresholds: list[float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        n_grades: int,
        *,
        max_training_rows: int = 8_000,
        max_training_values: int = 3_000_000,
        penalty: float = 0.01,
        seed: int = 42,
        id_column: str = "doc_id",
        text: str = "text",
        grade: str = "grade",
    ) -> QualityModel:
        """Train on ``ratings``, which maps document IDs to an integer ``grade`` from 0 to ``n_grades - 1``.

        Training data is sampled by ID hash: at most ``max_training_rows`` ratings, further limited to
        as many complete texts as fit within a total of ``max_training_values`` feature values.

        Ratings with a null ID, no matching document, or a null or unknown grade are ignored. Each remaining
        rating is one example, including duplicates. If documents share an ID, the lexicographically smallest
        text is used. With no ratings, all grades are equally likely.
        """
        if n_grades < 2:
            raise ValueError(f"n_grades must be at least 2, got {n_grades}")
        labels_df = ratings.select(
            as_column(id_column).alias("id"), as_column(grade).alias("grade")
        )
        labels_df = labels_df.filter(
            F.col("id").isNotNull() & F.col("grade").isin(*range(n_grades))
        )
        sample_order = [deterministic_uniform("id", seed, "quality"), F.col("grade")]
        sampled_labels_df = F.broadcast(
            labels_df.orderBy(*sample_order).limit(max_training_rows)
        )

        texts_df = docs.select(
            as_column(id_column).alias("id"), as_column(text).alias("text")
        ).join(sampled_labels_df, "id", "semi")
        texts_df = (
            texts_df.groupBy("id")
            .agg(F.min("text").alias("text"))
            .join(sampled_labels_df, "id")
        )
        features_udf = text_udf(
            _extract_sparse_features, "columns array<int>, values array<float>"
        )
        examples_df = texts_df.select(
            "id",
            "grade",
            features_udf(sanitise_text("text").cast("binary")).alias("features"),
        )
        cumulative_size = F.sum(F.size("features.columns")).over(
            Window.orderBy(*sample_order)
        )
        training_df = examples_df.withColumn(
            "fits", cumulative_size <= max_training_values
        ).filter("fits")

        model_params = _fit(
            training_df.select(F.col("grade").cast("int"), "features.*").toArrow(),
            n_grades,
            penalty,
        )
        return cls(*(param.tolist() for param in model_params))

    def grade(
        self,
        docs: DataFrame,
        *,
        min_grade: int | None = None,
        min_probability: float = 0.5,
        text: str = "text",
    ) -> DataFrame:
        """Add ``score``, ``expected_grade``, ``tail_probability`` and ``kept`` to every row, without a shuffle.

        ``tail_probability`` is ``P(grade >= min_grade)``, where ``min_grade`` defaults to the highest grade.
        ``kept`` is true if this is at least ``min_probability``. Null and empty texts score 0 and are
        never kept. Identical texts produce identical results.
        """
        max_grade = len(self.thresholds)
        min_grade = max_grade if min_grade is None else min_grade
        if not 1 <= min_grade <= max_grade:
            raise ValueError(
                f"min_grade must lie from 1 to {max_grade}, got {min_grade}"
            )
        weights = np.zeros(2**FEATURE_BITS, np.float32)
        weights[self.features] = self.weights
        score_udf = text_udf(lambda texts: _features(texts).times(weights), "double")
        score = score_udf(sanitise_text(text).cast("binary"))
        tail_probabilities = [
            1 / (1 + F.exp(threshold - score)) for threshold in self.thresholds
        ]
        return docs.withColumns(
            {
                "score": score,
                "expected_grade": sum(tail_probabilities),
                "tail_probability": tail_probabilities[min_grade - 1],
                "kept": (tail_probabilities[min_grade - 1] >= min_probability)
                & sanitise_text(text).rlike(r"\S"),
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON to a directory, which must not already contain a model."""
        Folder(spark, path).create_text(_MODEL_FILE, json.dumps(vars(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by :meth:`save`."""
        return cls(**json.loads(Folder(spark, path).read_text(_MODEL_FILE)))


def _features(texts: pa.Array) -> SparseRows:
    """Compute hashed features for each text, with values ``sqrt(feature count / word count)``.

    Each word yields three features: the word, its stem and its shape. The shape encodes the last byte and
    whether the word repeats the previous one, which captures decorative symbols, all-caps text and
    keyword stuffing even for out-of-vocabulary words.
    """
    words = WordBuffer.split(texts.to_pylist())
    hashes = words.hashes()
    word_shapes = np.frombuffer(words.data, np.uint8)[words.offsets[1:] - 2].astype(
        np.uint64
    )
    word_shapes[1:][(hashes[1:] == hashes[:-1]) & (np.diff(words.text_of) == 0)] += 256
    feature_hashes = np.stack(
        [hashes, mix_bits(~words.beginnings(_STEM_BYTES)), mix_bits(word_shapes)]
    )
    columns = (feature_hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
    flat_indices, counts = np.unique(
        words.text_of << FEATURE_BITS | columns, return_counts=True
    )
    rows = flat_indices >> FEATURE_BITS
    sizes = np.bincount(rows, minlength=len(texts))
    return SparseRows(
        sizes,
        flat_indices & (2**FEATURE_BITS - 1),
        np.sqrt(counts / words.counts[rows]),
    )


def _extract_sparse_features(texts: pa.Array) -> pa.StructArray:
    sizes, columns, values = _features(texts)
    offsets = np.append(0, np.cumsum(sizes))
    list_arrays = [
        pa.ListArray.from_arrays(offsets, flat)
        for flat in (columns.astype(np.int32), values.astype(np.float32))
    ]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def _compute_feature_scales(
    rows: SparseRows, grades: np.ndarray, n_grades: int
) -> np.ndarray:
    """Compute scale factors that allow larger weights for discriminative features (Wang and Manning 2012).

    Each factor is the squared log ratio between the grades where the feature is relatively most and least frequent.
    Features that are rare, or have no significant association with the grade, get a scale of 0.
    """
    frequent_features = np.flatnonzero(
        np.bincount(rows.columns, minlength=2**FEATURE_BITS) >= _MIN_DOCUMENT_FREQUENCY
    )
    scales = np.zeros(2**FEATURE_BITS)
    if not len(frequent_features):
        return scales

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows.columns, values)[frequent_features]

    observed = np.stack(
        [
            sum_by_feature(rows.values * np.repeat(grades == grade, rows.sizes))
            for grade in range(n_grades)
        ]
    )
    observed = observed[observed.any(axis=1)]
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    chi_squared = (
        ((observed - expected) ** 2 / expected).sum(axis=0)
        * observed.sum(axis=0)
        / sum_by_feature(rows.values**2)
    )
    is_significant = chi_squared > n_grades - 1 + _STANDARD_DEVIATIONS * math.sqrt(
        2 * (n_grades - 1)
    )
    smoothing = 2 * rows.values.mean()
    scales[frequent_features] = (
        is_significant
        * np.ptp(np.log((observed + smoothing) / (expected + smoothing)), axis=0) ** 2
    )
    return scales


def _fit(
    sample: pa.Table, n_grades: int, penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the model and return the selected feature indices, their weights, and the thresholds."""
    flat_arrays = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("columns", "values")
    )
    rows = SparseRows(pc.list_value_length(sample["columns"]).to_numpy(), *flat_arrays)
    grades = sample["grade"].to_numpy()
    scales = _compute_feature_scales(rows, grades, n_grades)
    features = np.flatnonzero(scales)
    is_selected = (scales > 0)[rows.columns]
    columns = rows.columns[is_selected]
    sizes = rows.row_sums(is_selected.astype(np.int32))
    scaled_rows = SparseRows(
        sizes,
        np.searchsorted(features, columns),
        rows.values[is_selected] * scales[columns],
    )
    weights, thresholds = fit_cumulative_link(
        scaled_rows, len(features), grades, n_grades, penalty
    )
    return features, weights * scales[features], thresholds
