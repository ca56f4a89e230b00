"""Jobs that run each operator on a full table with production settings.

The outputs are reports containing counts and digests instead of raw text, so runs are cheap to
compare. ``data_dir`` contains a Parquet file or directory ``<table>.parquet`` for each table in ``SCHEMAS``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.labels import recode
from tallyforge.llm import quality_rules
from tallyforge.llm.chat import DEFAULT_TEMPLATE, format_conversations
from tallyforge.llm.credentials import STRONG_KINDS, find_secrets
from tallyforge.llm.embedding_dedup import group_similar_embeddings
from tallyforge.llm.mixing import SourceMixture
from tallyforge.llm.packing import pack_documents
from tallyforge.llm.personal_data import PLAIN_KINDS, find_personal_data
from tallyforge.llm.quality_model import QualityModel
from tallyforge.llm.simhash import group_near_duplicates
from tallyforge.llm.substring_dedup import remove_repeated_passages
from tallyforge.llm.texts import sanitise_text
from tallyforge.llm.tokens import resolve_tokenizer_path
from tallyforge.sources.tables import table_path

SCHEMAS = {
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
}

SIMHASH_SETTINGS = {"shingle_words": 3, "max_distance": 3}
MIX_SETTINGS = {"weights": (3, 1, 2), "total_share": 1.5, "max_epochs": 2}
PACKING_SETTINGS = {"sequence_length": 1024, "end_id": 2}
TOKENIZER_FILENAME = "byte_bpe_50k.json"

JUNK, TOXIC, CLEAN = GRADES = range(3)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.9
) -> DataFrame:
    """Group near-duplicate embeddings and flag the record to keep in each group."""
    return group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=min_cosine
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII counts and spans for each document."""
    pii_df = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    return _build_span_report(pii_df, F.col("personal_data"), PLAIN_KINDS)


def quality_grades(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a junk/toxic/clean model on the labels, score the documents and flag likely clean ones as ``kept``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = QualityModel.fit(
        docs,
        derive_quality_grades(read_corpus_table(spark, data_dir, "labels")),
        len(GRADES),
    )
    if model_dir:
        model.save(spark, model_dir)
    return model.grade(docs, min_grade=CLEAN).select(
        "doc_id", "score", "expected_grade", "tail_probability", "kept"
    )


def derive_quality_grades(labels: DataFrame) -> DataFrame:
    """Combine the ``quality`` and ``toxic`` labels into ``grade``, which is null if they are inconclusive."""
    grade = recode("quality", {0: JUNK, 1: recode("toxic", {1: TOXIC, 0: CLEAN})})
    return labels.select("doc_id", grade.alias("grade"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words the source mixture samples from each document."""
    plan = SourceMixture(
        read_corpus_table(spark, data_dir, "documents"), **MIX_SETTINGS
    ).plan
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passages(
    spark: SparkSession, data_dir: str, window_words: int = 20
) -> DataFrame:
    """Remove duplicate passages and report a digest of each document's remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window_words=window_words
    )
    normalised_text = F.trim(
        F.regexp_replace(sanitise_text("text"), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, failed rules, and results under the base and standard policies."""
    return quality_rules.build_ledger(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *quality_rules.QualityMetrics._fields[:5],
        (~quality_rules.BASE_POLICY.keeps()).alias("base_failed"),
        quality_rules.STANDARD_POLICY.keeps().alias("kept"),
        *quality_rules.QualityMetrics._fields[5:],
        "failure_bits",
        F.array_join(quality_rules.failed_rules(), ",").alias("failed_rules"),
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per policy, how many documents and words would be recovered by disabling each rule."""
    return quality_rules.compute_rule_ablations(quality_ledger(spark, data_dir))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations as training text with a loss mask over the assistant's responses."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def chat_round_trip(turns_df: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and report digests of the turns and the text the loss mask selects."""
    # Digests need each conversation in a single partition, so all steps can reuse this shuffle.
    examples_df = format_conversations(turns_df.repartition("conv_id"))
    serialised_turns = F.transform(
        DEFAULT_TEMPLATE.read_turns("formatted"),
        lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
    )
    parsed_segment = F.struct(
        "segment",
        serialised_turns.alias("turns"),
        DEFAULT_TEMPLATE.read_loss_text("formatted", "loss_spans").alias("loss_text"),
    )
    conversations_df = examples_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed_segment)).alias("segments"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    all_turns = F.flatten("segments.turns")
    loss_text = F.array_join("segments.loss_text", "")
    return conversations_df.select(
        "conv_id",
        F.size(all_turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(all_turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def sequence_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents and assign each piece to a packed sequence and offset."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir),
        with_tokens=False,
        **PACKING_SETTINGS,
    )


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and spans of leaked credentials for each document."""
    return _build_span_report(
        find_secrets(read_corpus_table(spark, data_dir, "documents")),
        F.col("secrets"),
        STRONG_KINDS,
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), **SIMHASH_SETTINGS
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _build_span_report(
    docs: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Return a count per base kind, a digest of the base-kind spans, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(selected_spans: Column) -> Column:
        return F.array_join(
            F.transform(
                selected_spans,
                lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]),
            ),
            ",",
        )

    return docs.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
