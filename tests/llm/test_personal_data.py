"""Test anchor-based PII detection against reference regexes. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from tallyforge.llm import jobs
from tallyforge.llm.personal_data import (
    PLAIN_KINDS,
    find_personal_data,
    redact_personal_data,
)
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
from tests.support import assert_same_rows, plan_of, collect_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@@..  -+()_%aZ019é😀İK٣\n",
    "255",
    "256",
    "007",
    "1.2",
    ".3.4",
    "a.b",
    "+1 (555) 010",
    "4111 1111 ",
]

MASKING_CASES = {
    "write to Jo.Doe+x@mail.example.org.": "write to [EMAIL].",
    "😀 10.0.0.255, not 10.0.0.256": "😀 [IP], not 10.0.0.256",
    "4111-1111-1111-1111 but 4111-1111-1111-1112": "[CARD] but 4111-1111-1111-1112",
    "call +1 (555) 010-0000 now": "call [PHONE] now",
    "jo [at] example [dot] org": "[SPELLED_EMAIL]",
    "from 2001:DB8::8a2e:370 at 12:30:45 in std::a1::b2": "from [IPV6] at 12:30:45 in std::a1::b2",
    "4111 1111 1111 1111 12 29": "[EMBEDDED_CARD] 12 29",
    "Tel.: (555) 010-0000, hotel 1234567": "Tel.: [LOCAL_PHONE], hotel 1234567",
    "ftp://jo:pw@localhost/x https://example.org/@jo": "ftp://[URL_ACCOUNT]@localhost/x https://example.org/@jo",
    "IBAN: BE68 5390 0754 7034 was paid": "IBAN: [IBAN] was paid",
    "IBAN: BE69 5390 0754 7034": "IBAN: BE69 5390 0754 7034",
    "my SSN is 123-45-6789, not ssn 000-45-6789": "my SSN is [SSN], not ssn 000-45-6789",
    "Account no. 12345678; account 12 is closed": "Account no. [ACCOUNT]; account 12 is closed",
    "at 221B Made Up Street, 5 miles down the road": "at [STREET_ADDRESS], 5 miles down the road",
    "root@192.0.2.1": "[EMAIL]",
}


def is_valid(kind, candidate):
    digits = [int(character) for character in candidate if character in "0123456789"]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_report(doc_id, text):
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return (
        doc_id,
        *(sum(span[0] == kind for span in spans) for kind in PLAIN_KINDS),
        sha256(format_spans(spans)),
    )


def test_job_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fuzz_texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(6000)]
    rows = [
        *sample_rows("sf0.01", "documents", "doc_id", "text"),
        *enumerate([*EDGE_CASE_TEXTS, *fuzz_texts], 10_000),
    ]
    expected = [reference_report(*row) for row in rows]

    report = jobs.personal_data_report(spark, write_documents(tmp_path, rows))

    assert all(sum(row[i] for row in expected) > 50 for i in range(1, 5))
    assert_same_rows(report.drop("spans"), expected)
    assert plan_of(report).count("ArrowEvalPython") == 1 and "Exchange" not in plan_of(
        report
    )


def test_report_lists_spans_for_plain_and_extended_kinds(spark, tmp_path):
    report = jobs.personal_data_report(
        spark, write_documents(tmp_path, [(1, "é acct 12345678 1.2.3.4@a.b")])
    )

    (row,) = collect_rows(report)
    assert row == (
        1,
        1,
        1,
        0,
        0,
        sha256("email:16:27,ip:16:23"),
        "account:7:15,email:16:27,ip:16:23",
    )


def test_redacts_each_pii_kind_and_preserves_other_text(spark):
    texts = [*MASKING_CASES, *EDGE_CASE_TEXTS, generate_text(1, 500)]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    docs = with_clashing_columns(documents(spark, rows))

    redacted_df = redact_personal_data(docs)

    assert redacted_df.dtypes == docs.dtypes
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [(doc_id, MASKING_CASES.get(text, text)) for doc_id, text in rows],
    )


@pytest.mark.parametrize("filler", ["a", "7", "a@", "1:", "+1", "://"])
def test_long_text_is_fully_scanned_in_linear_time(spark, filler):
    text = filler * 200_000 + " ; jo@example.org"

    result = find_personal_data(
        with_clashing_columns(documents(spark, [(1, text)]))
    ).select("personal_data")

    assert collect_rows(result) == [
        ([{"kind": "email", "start": len(text) - 14, "end": len(text)}],)
    ]


def test_empty_input_returns_empty_report(spark, tmp_path):
    assert jobs.personal_data_report(spark, write_documents(tmp_path, [])).isEmpty()
