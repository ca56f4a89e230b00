"""Text classification using logistic regression on hashed term frequencies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.names import as_column, as_columns
from tallyforge.functions.text import words
from tallyforge.models.examples import FEATURES_COLUMN, training_examples

N_FEATURES = 200
MAX_ITERATIONS = 1000


def with_term_frequencies(
    rows: DataFrame, text: str, output: str, *, n_features: int = N_FEATURES
) -> DataFrame:
    """Add a sparse term frequency vector with ``n_features`` buckets. Null text yields a zero vector.

    Feature hashing avoids building or broadcasting a vocabulary.
    """
    tokenized_df = rows.withColumn("_words", F.coalesce(words(text), F.array()))
    return (
        HashingTF(numFeatures=n_features, inputCol="_words", outputCol=output)
        .transform(tokenized_df)
        .drop("_words")
    )


@dataclass(frozen=True)
class TextClassifier:
    """A fitted binary text classifier."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        text: str,
        label: str,
        *,
        n_features: int = N_FEATURES,
        penalty: float = 0.01,
    ) -> TextClassifier:
        """Train on the rows with non-null text and a label of 0 or 1. ``penalty`` is the L2 regularisation strength.

        Runs until convergence, and raises ``ArithmeticError`` if it reaches ``MAX_ITERATIONS``.
        """
        features_df = with_term_frequencies(
            rows.filter(as_column(text).isNotNull()),
            text,
            FEATURES_COLUMN,
            n_features=n_features,
        )
        estimator = LogisticRegression(
            featuresCol=FEATURES_COLUMN,
            probabilityCol="_probabilities",
            rawPredictionCol="",
            predictionCol="",
            family="binomial",
            regParam=penalty,
            # All features are counts, so regularise them on their original scale.
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
        )
        model = estimator.fit(training_examples(features_df, label, n_features))
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise ArithmeticError(
                f"the regression did not converge in {MAX_ITERATIONS} iterations"
            )
        return cls(model)

    @classmethod
    def load(cls, path: str) -> TextClassifier:
        """Load a model written to ``path`` by :meth:`save`."""
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.regression.save(path)

    def score(self, rows: DataFrame, text: str) -> DataFrame:
        """Add the class 1 ``probability`` and the ``prediction``, both null for null text. Supports streaming input."""
        features_df = with_term_frequencies(
            rows, text, FEATURES_COLUMN, n_features=self.regression.numFeatures
        )
        probability = F.when(
            as_column(text).isNotNull(), vector_to_array("_probabilities")[1]
        )
        scored_df = self.regression.transform(features_df).select(
            *as_columns(rows.columns), probability.alias("probability")
        )
        return scored_df.withColumn(
            "prediction", (F.col("probability") > 0.5).cast("int")
        )
