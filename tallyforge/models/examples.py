"""Training data preparation for MLlib classifiers."""

from __future__ import annotations

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.names import as_column

FEATURES_COLUMN = "_features"

log = logging.getLogger(__name__)


def training_examples(df: DataFrame, label: str, n_features: int) -> DataFrame:
    """Select the ``FEATURES_COLUMN`` vector and ``label`` from the rows labelled 0 or 1.

    MLlib cannot fit an empty DataFrame. If there are no such rows, return one all-zero example per
    class, so the model predicts both classes with equal probability.
    """
    examples_df = df.filter(as_column(label).isin(0, 1)).select(
        FEATURES_COLUMN, as_column(label).cast("double").alias("label")
    )
    if not examples_df.isEmpty():
        return examples_df
    log.warning(
        "there are no labelled rows to learn from, so the model will score all rows alike"
    )
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), n_features))
    return df.sparkSession.range(2, numPartitions=1).select(
        zero_vector.alias(FEATURES_COLUMN), F.col("id").alias("label")
    )
