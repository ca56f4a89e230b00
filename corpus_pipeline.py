"""Convert raw documents into packed training sequences: ``python corpus_pipeline.py DATA_DIR RESULT_DIR``.

Each stage consumes the full output of the previous stage, and all but the last preserve the document
schema. Empty input produces empty output, and extra columns are passed through regardless of
their names. This module is part of :mod:`tallyforge.llm`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.jobs import (
    MIX_SETTINGS,
    PACKING_SETTINGS,
    SIMHASH_SETTINGS,
    TOKENIZER_FILENAME,
    read_corpus_table,
)
from tallyforge.llm.mixing import SourceMixture
from tallyforge.llm.packing import pack_documents
from tallyforge.llm.personal_data import redact_personal_data
from tallyforge.llm.quality_rules import STANDARD_POLICY, drop_rejected
from tallyforge.llm.simhash import drop_near_duplicates
from tallyforge.llm.tokens import resolve_tokenizer_path
from tallyforge.plans.workspace import materialize
from tallyforge.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including those with null or empty text."""
    return drop_rejected(docs, STANDARD_POLICY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first row of each group. Rows with a null ID are retained."""
    return drop_near_duplicates(docs, **SIMHASH_SETTINGS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null, with a null ``n_chars``."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source, including null, meets its target.

    Upsampled copies keep the original document ID.
    """
    return SourceMixture(docs, **MIX_SETTINGS).documents(whole=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the packed chunks with their tokens and positions.

    Null or empty text produces only the EOS token.
    """
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), **PACKING_SETTINGS
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("result_dir", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.result_dir
    )
