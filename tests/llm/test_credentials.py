"""Tests for secret detection and redaction. All keys, passwords and hosts are fake."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tallyforge.llm import jobs, lookups
from tallyforge.llm.credentials import find_secrets, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    format_spans,
    generate_text,
    sample_rows,
    sha256,
    with_clashing_columns,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows, settings

# Maps each secret kind to (regex, capture group, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
FRAGMENTS = [
    *"=:  \"'\né😀",
    "Token",
    "toKen",
    "API_key",
    "passwd=",
    "AKIA",
    "MADEUP00",
    "0123abcd",
    "01234567",
]

ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "MadeUp0/" * 5

MASKING_CASES = {
    f"{RANDOM_KEY} alone": f"{RANDOM_KEY} alone",
    f"{ACCESS_ID} alone": "[ACCESS] alone",
    f"{ACCESS_ID} with {RANDOM_KEY}": "[ACCESS] with [RANDOM]",
    f"{ACCESS_ID}\n \r\n{RANDOM_KEY}": f"[ACCESS]\n \r\n{RANDOM_KEY}",
    "[a]\nuser = jo_doe\n[b]\npwd = hunter2\n": "[a]\nuser = jo_doe\n[b]\npwd = hunter2\n",
    "Server=db1;User Id=jo_doe;Password=hunter2;": "Server=[HOST];User Id=[USER];Password=[PASSWORD];",
    "user: jo_doe at https://example.org": "user: jo_doe at https://example.org",
    "DB_USER=jo_doe\nDB_PASSWORD=${FROM_VAULT}": "DB_USER=jo_doe\nDB_PASSWORD=${FROM_VAULT}",
    "😀 pg://jo:hunter2@db.example:5432/x": "😀 pg://[URL_USER]:[URL_PASSWORD]@[URL]/x",
}


def reference_report(doc_id, text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return (
        doc_id,
        *(sum(span[0] == kind for span in spans) for kind in PATTERNS),
        sha256(format_spans(spans)),
    )


def test_report_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fuzz_texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(3000)]
    rows = [
        *sample_rows("sf0.01", "documents", "doc_id", "text"),
        *enumerate([*EDGE_CASE_TEXTS, *fuzz_texts], 10_000),
    ]
    expected = [reference_report(*row) for row in rows]

    report_df = jobs.secrets_report(spark, write_documents(tmp_path, rows))

    assert all(sum(row[index] for row in expected) > 50 for index in range(1, 4))
    assert_same_rows(report_df.drop("spans"), expected)


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_redacts_weak_matches_only_near_complementary_match(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ENTRIES", max_broadcast)
    texts = [*MASKING_CASES, *EDGE_CASE_TEXTS, generate_text(1, 500)]
    # Matches must not be paired across rows with duplicate or null IDs.
    rows = [
        *enumerate(texts),
        (2, texts[2]),
        *((doc_id, text) for doc_id in (-1, None) for text in texts[:3]),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))

    redacted_df = redact_secrets(docs_df)

    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [(doc_id, MASKING_CASES.get(text, text)) for doc_id, text in rows],
    )


def test_proximity_threshold_is_exact_at_any_offset(spark):
    orderings = [(ACCESS_ID, RANDOM_KEY), (RANDOM_KEY, ACCESS_ID)]
    cases = [
        (" " * offset + a + " " * gap + b, gap)
        for offset in range(10)
        for gap in (9, 10, 11)
        for a, b in orderings
    ]

    secrets_df = find_secrets(
        documents(spark, [(gap, text) for text, gap in cases]), reach=10
    )

    partners_df = (
        secrets_df.select("doc_id", F.inline("secrets"))
        .filter("kind = 'random'")
        .select("doc_id", "partners")
    )
    assert_same_rows(
        partners_df, [(gap, ["identifier"]) for _, gap in cases if gap <= 10]
    )


def test_long_text_with_many_secrets_avoids_all_pairs_comparison(spark):
    docs_df = with_clashing_columns(
        documents(spark, [(1, f"{ACCESS_ID} {RANDOM_KEY}\n" * 20_000)])
    )

    assert collect_rows(find_secrets(docs_df).select(F.size("secrets"))) == [(40_000,)]


def test_report_does_not_shuffle_text_when_matches_exceed_broadcast_limit(
    spark, monkeypatch, capsys, sample_dir
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ENTRIES", -1)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        jobs.secrets_report(spark, sample_dir).explain("formatted")

    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert any("doc_id#" in columns for columns in shuffle_inputs)
    assert not any("text#" in columns for columns in shuffle_inputs)


def test_empty_input_returns_empty_report(spark, tmp_path):
    assert jobs.secrets_report(spark, write_documents(tmp_path, [])).isEmpty()
