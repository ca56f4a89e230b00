"""Email jobs: word counts, feature hashing and spam classification."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.labels import recode
from tallyforge.functions.text import words
from tallyforge.models.evaluation import accuracy
from tallyforge.models.sampling import TEST, TRAIN, data_split
from tallyforge.models.text_classifier import TextClassifier, with_term_frequencies
from tallyforge.operators.sets import union_all
from tallyforge.operators.words import word_counts
from tallyforge.plans.workspace import resolve_output_dir
from tallyforge.sources.folders import Folder
from tallyforge.sources.lines import LINE, read_lines
from tallyforge.sources.tables import read_table
from tallyforge.streaming.arrivals import (
    AVAILABLE_NOW,
    Pace,
    append_stream,
    stream_table,
)

FOLDER_LABELS = {"spam": 1, "non_spam": 0}

_MODEL_POINTER_FILE = "model.txt"

log = logging.getLogger(__name__)


def email_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term and document frequencies per folder to identify words that indicate spam."""
    counts = word_counts(read_table(spark, data_dir, "emails"), "body", ["folder"])
    return counts.withColumnRenamed("n_texts", "n_emails")


def email_hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each email as 200 hashed term frequencies, in a plain array usable by any classifier."""
    hashed = with_term_frequencies(
        read_table(spark, data_dir, "emails").filter("body IS NOT NULL"),
        "body",
        "counts",
    )
    return hashed.select(
        "email_id",
        F.size(words("body")).alias("n_words"),
        vector_to_array("counts").cast("array<int>").alias("features"),
    )


def spam_classifier(spark: SparkSession, spam_dir: str, non_spam_dir: str) -> DataFrame:
    """Train and evaluate a spam classifier on two directories of text files, using an 80/20 train/test split.

    Each line holds a tab-separated email ID and body. A missing ID defaults to the hash of the line.
    Returns each email's label, split and prediction, with the test accuracy repeated on every row.
    """
    input_dirs = {"spam": spam_dir, "non_spam": non_spam_dir}
    emails = union_all(
        _read_mail(spark, path, FOLDER_LABELS[name])
        for name, path in input_dirs.items()
    )
    emails = emails.withColumn("data_split", data_split("email_id"))
    model = TextClassifier.fit(
        emails.filter(F.col("data_split") == TRAIN), "body", "label"
    )

    scored = model.score(emails, "body").select(
        "email_id", "label", "data_split", "prediction"
    )
    (test_accuracy,) = (
        scored.filter(F.col("data_split") == TEST)
        .agg(accuracy("label", "prediction"))
        .first()
    )
    log.info(
        "test accuracy: %s",
        "unknown" if test_accuracy is None else f"{test_accuracy:.2f}",
    )
    return scored.withColumn("accuracy", F.lit(test_accuracy).cast("double"))


def stream_spam_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score each incoming email once with a saved spam model, and return all scores so far.

    The first run trains the model on the existing labelled emails. Subsequent runs reuse it.
    """
    output_folder = Folder(spark, resolve_output_dir(spark, output_dir))
    if not output_folder.has(_MODEL_POINTER_FILE):
        labelled_emails = read_table(spark, data_dir, "emails").withColumn(
            "label", recode("folder", FOLDER_LABELS)
        )
        # Write the pointer file last, so an interrupted save never leaves it referencing a partial model.
        model_name = f"model-{uuid.uuid4().hex}"
        TextClassifier.fit(labelled_emails, "body", "label").save(
            output_folder.child(model_name)
        )
        output_folder.create_text(_MODEL_POINTER_FILE, model_name)
    model = TextClassifier.load(
        output_folder.child(output_folder.read_text(_MODEL_POINTER_FILE))
    )

    scored = model.score(stream_table(spark, data_dir, "emails", pace), "body")
    scores = scored.select(
        "email_id", F.col("probability").alias("spam_probability"), "prediction"
    )
    return append_stream(scores, output_folder, "scores", pace)


def _read_mail(spark: SparkSession, path: str, label: int) -> DataFrame:
    line = F.col(LINE)
    fields = F.split(line, "\t", 2)
    parsed_id = F.when(F.size(fields) == 2, fields[0].try_cast("bigint"))
    lines = read_lines(spark, path).filter(line != "")
    return lines.select(
        F.coalesce(parsed_id, F.xxhash64(line)).alias("email_id"),
        F.when(parsed_id.isNull(), line).otherwise(F.get(fields, 1)).alias("body"),
        F.lit(label).alias("label"),
    )
