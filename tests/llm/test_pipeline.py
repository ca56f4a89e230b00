"""Test each pipeline stage on the output of the previous stage. All contact details are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tallyforge.plans.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
    write_documents,
)
from tests.llm.test_mixing import reference_targets, words_per_source
from tests.llm.test_packing import reference_chunks, sequence_lengths
from tests.support import assert_same_rows, collect_rows

CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 60 + doc_id), ["a", "b", "b", None][doc_id % 4])
    for doc_id in range(80)
]
CLEAN_DOCS += [(80, generate_text(80, 3000), "a"), (None, generate_text(81, 70), "a")]
PII_DOC = (90, f"{generate_text(90, 70)} jo@example.org +1 (555) 010-0000", "a")
DUPLICATE_DOCS = [
    (100, CLEAN_DOCS[0][1], "b"),
    (101, CLEAN_DOCS[80][1] + " again", "a"),
    CLEAN_DOCS[1],
]
LOW_QUALITY_DOCS = [
    (doc_id, text, "a")
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS, generate_text(1, 90).replace(" ", "$$ ")], 200
    )
]


@pytest.fixture(scope="module")
def outputs(spark):
    stage_dfs = [
        with_clashing_columns(
            documents(spark, [*CLEAN_DOCS, PII_DOC, *DUPLICATE_DOCS, *LOW_QUALITY_DOCS])
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], ""), name))
    return stage_dfs


def collect_documents(docs):
    return collect_rows(docs.select("doc_id", "text", "source"))


def test_all_stages_except_last_preserve_input_schema(outputs):
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[1:-1])


def test_removes_low_quality_documents_then_duplicates(outputs):
    assert_same_rows(
        collect_documents(outputs[1]), [*CLEAN_DOCS, PII_DOC, *DUPLICATE_DOCS]
    )
    assert_same_rows(collect_documents(outputs[2]), [*CLEAN_DOCS, PII_DOC])


def test_personal_data_is_masked(outputs):
    assert_same_rows(
        collect_documents(outputs[3]),
        [*CLEAN_DOCS, (90, f"{generate_text(90, 70)} [EMAIL] [PHONE]", "a")],
    )
    assert outputs[3].filter("n_chars <> length(text)").isEmpty()


def test_mixing_meets_source_targets_with_whole_documents(outputs):
    before = collect_documents(outputs[3])
    after = collect_documents(outputs[4])

    word_counts = words_per_source((source, text) for _, text, source in after)
    assert set(after) <= set(before) and max(Counter(after).values()) == 2
    for source, target in reference_targets(before).items():
        max_doc_words = max(
            len(split_words(text))
            for _, text, doc_source in before
            if doc_source == source
        )
        assert abs(word_counts[source] - target) <= max_doc_words / 2 + 1


def test_every_mixed_row_is_packed(outputs):
    expected = reference_chunks(
        (doc_id, text) for doc_id, text, _ in collect_documents(outputs[4])
    )

    assert_same_rows(
        outputs[5].select("doc_id", "piece", "start", "length", "token_ids"), expected
    )
    assert max(sequence_lengths(outputs[5])) == 1024


def test_end_to_end_run_matches_stage_by_stage_output(spark, outputs, tmp_path):
    assert_same_rows(
        corpus_pipeline.run(
            spark, write_documents(tmp_path, collect_documents(outputs[0]))
        ),
        outputs[5],
    )


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).isEmpty()
