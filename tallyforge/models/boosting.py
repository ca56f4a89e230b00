"""Gradient-boosted trees with probability calibration for imbalanced binary classification."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.names import as_column, as_columns
from tallyforge.functions.numbers import finite
from tallyforge.functions.randomness import deterministic_uniform
from tallyforge.models.calibration import Sigmoid, fit_sigmoid
from tallyforge.models.examples import FEATURES_COLUMN, training_examples
from tallyforge.models.sampling import bounded_sample
from tallyforge.plans.workspace import enable_checkpoints
from tallyforge.sources.folders import Folder

_SETTINGS_FILE = "calibration.json"
_TREES_DIR = "trees"


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for boosting and calibration.

    Training scans the cached, binned rows once per level of each tree, so it is capped at
    ``max_training_rows`` labelled rows, sampled by id hash. Scoring has no row limit.
    """

    n_trees: int = 100
    depth: int = 2
    learning_rate: float = 0.1
    calibration_share: float = 0.2
    max_training_rows: int = 1_000_000
    seed: int = 42


DEFAULT_BOOSTING = BoostingSettings()


@dataclass(frozen=True)
class CalibratedTrees:
    """A fitted, calibrated GBT model. ``fill_values`` maps each feature name to its imputation value."""

    trees: GBTClassificationModel
    fill_values: dict[str, float]
    sigmoid: Sigmoid

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        id_column: str,
        features: Sequence[str],
        label: str,
        settings: BoostingSettings = DEFAULT_BOOSTING,
    ) -> CalibratedTrees:
        """Train on the rows labelled 0 or 1, imputing null and non-finite features with the mean.

        Trees are overconfident on their training data, so a fraction of the rows, selected by
        ``id_column``, is held out for calibration.
        """
        enable_checkpoints(rows.sparkSession)
        labelled_df = rows.filter(as_column(label).isin(0, 1)).select(
            *as_columns([id_column, *features, label])
        )
        sample_df = bounded_sample(
            labelled_df, id_column, settings.max_training_rows, seed=settings.seed
        )
        is_holdout = (
            deterministic_uniform(id_column, settings.seed, "calibration")
            < settings.calibration_share
        )
        means = sample_df.agg(*(F.avg(finite(name)) for name in features)).first()
        fill_values = {
            name: float(mean or 0) for name, mean in zip(features, means, strict=True)
        }

        train_df = sample_df.filter(~is_holdout).select(
            _build_feature_vector(fill_values), as_column(label)
        )
        estimator = GBTClassifier(
            featuresCol=FEATURES_COLUMN,
            maxIter=settings.n_trees,
            maxDepth=settings.depth,
            stepSize=settings.learning_rate,
            minInstancesPerNode=10,
            seed=settings.seed,
        )
        trees = estimator.fit(training_examples(train_df, label, len(features)))
        trees.setRawPredictionCol("_margins").setProbabilityCol("").setPredictionCol("")
        uncalibrated = cls(trees, fill_values, Sigmoid(1.0, 0.0))
        holdout_df = uncalibrated._with_margin(sample_df.filter(is_holdout))
        return replace(
            uncalibrated, sigmoid=fit_sigmoid(holdout_df, "_margin", label).sigmoid
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CalibratedTrees:
        """Load a model written to ``path`` by :meth:`save`."""
        folder = Folder(spark, path)
        metadata = json.loads(folder.read_text(_SETTINGS_FILE))
        trees = GBTClassificationModel.load(folder.child(_TREES_DIR))
        return cls(trees, metadata["fill_values"], Sigmoid(**metadata["sigmoid"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The calibration is written last, so a partial save cannot be loaded."""
        folder = Folder(spark, path)
        self.trees.save(folder.child(_TREES_DIR))
        metadata = {"fill_values": self.fill_values, "sigmoid": asdict(self.sigmoid)}
        folder.create_text(_SETTINGS_FILE, json.dumps(metadata))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a non-null ``probability`` column with the calibrated probability of class 1."""
        probability = self.sigmoid.probability("_margin").alias("probability")
        return self._with_margin(rows).select(*as_columns(rows.columns), probability)

    def _with_margin(self, rows: DataFrame) -> DataFrame:
        scored_df = self.trees.transform(
            rows.select("*", _build_feature_vector(self.fill_values))
        )
        return scored_df.withColumn("_margin", vector_to_array("_margins")[1])


def _build_feature_vector(fill_values: dict[str, float]) -> Column:
    imputed = (
        F.coalesce(finite(name), F.lit(value)) for name, value in fill_values.items()
    )
    return array_to_vector(F.array(*imputed)).alias(FEATURES_COLUMN)
