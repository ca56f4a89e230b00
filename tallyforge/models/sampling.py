"""Deterministic splits, samples and synthetic data derived only from row ids and a seed.

Results are reproducible regardless of row order or partitioning, and a row's random value does not
change when other rows are added or removed. ``randomSplit`` and ``rand`` guarantee none of this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.names import ColumnOrName, as_column
from tallyforge.functions.randomness import deterministic_uniform
from tallyforge.plans.workspace import materialize

TRAIN = "train"
TEST = "test"


def data_split(
    id_column: ColumnOrName, *, test_share: float = 0.2, seed: int = 42
) -> Column:
    """Return a column that assigns about ``test_share`` of the ids to 'test' and the rest to 'train'."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie from 0 to 1, got {test_share}")
    return F.when(
        deterministic_uniform(id_column, seed, "split") < test_share, TEST
    ).otherwise(TRAIN)


def split_train_test(
    df: DataFrame, id_column: ColumnOrName, *, test_share: float = 0.2, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training and test DataFrames using :func:`data_split`."""
    split = data_split(id_column, test_share=test_share, seed=seed)
    return df.filter(split == TRAIN), df.filter(split == TEST)


def bounded_sample(
    df: DataFrame, id_column: ColumnOrName, max_rows: int, *, seed: int = 42
) -> DataFrame:
    """Materialize the ``max_rows`` rows with the lowest random values, or return ``df`` if it is within the limit."""
    n_rows = df.count()
    if n_rows <= max_rows:
        return df
    random_value = deterministic_uniform(id_column, seed, "sample")
    # Pre-filter so that each partition does not send a full max_rows rows to the global limit.
    sample_df = (
        df.filter(random_value < (1.2 * max_rows + 100) / n_rows)
        .orderBy(random_value)
        .limit(max_rows)
    )
    return materialize(sample_df.repartition(as_column(id_column)), "sample")


def generate_labelled_data(
    ids_df: DataFrame,
    id_column: str,
    features: Sequence[str],
    label: str,
    *,
    positive_share: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Generate independent uniform features in [0, 1) and a binary label for each id.

    Use ``spark.range(n)`` as ``ids_df`` to generate a dataset of any size.
    """
    return ids_df.select(
        as_column(id_column),
        *(
            deterministic_uniform(id_column, seed, name).alias(name)
            for name in features
        ),
        (deterministic_uniform(id_column, seed, label) < positive_share)
        .cast("int")
        .alias(label),
    )
