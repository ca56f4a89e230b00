"""Word counts for text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.names import as_columns
from tallyforge.functions.text import words


def word_counts(df: DataFrame, text_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute term frequency (``n_occurrences``) and document frequency (``n_texts``) per group and ``word``.

    Each document's tokens are concatenated with its distinct tokens, so both metrics are simple counts
    that support map-side aggregation. A distinct count would shuffle every word of every document.
    """
    tokens = F.col("_words")
    tokenized_df = df.select(*as_columns(keys), words(text_col).alias("_words")).select(
        *as_columns(keys),
        F.size(tokens).alias("_n_words"),
        F.concat(tokens, F.array_distinct(tokens)).alias("_words"),
    )
    is_occurrence = F.col("_index") < F.col("_n_words")
    return (
        tokenized_df.select(
            *as_columns(keys), "_n_words", F.posexplode(tokens).alias("_index", "word")
        )
        .groupBy(*as_columns(keys), "word")
        .agg(
            F.count_if(is_occurrence).alias("n_occurrences"),
            F.count_if(~is_occurrence).alias("n_texts"),
        )
    )
