"""Test the quality rule ledger against pure-Python metrics. The low-quality texts are deliberately corrupted."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyforge.llm import jobs
from tallyforge.llm.quality_rules import (
    CIVIL_POLICY,
    POLICIES,
    Rule,
    build_ledger,
    drop_rejected,
    evaluate_rules,
    failed_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    with_clashing_columns,
    split_words,
    write_documents,
)
from tests.support import assert_same_rows, data_dir, plan_of, collect_rows

CLEAN_TEXT = generate_text(1, 120)
FAILING_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT.replace(' ', '  ')}",
    "odd_word_length": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": CLEAN_TEXT + "\nmenu" * 15,
    "shouting": CLEAN_TEXT.upper(),
    "mostly_digits": " ".join(map(str, range(1000, 1060))),
    "bullet_list": "• " + CLEAN_TEXT.replace("\n", "\n - "),
    "teaser_lines": CLEAN_TEXT.replace("\n", "…\n"),
    "insults": CLEAN_TEXT + " Stupid, worthless!",
}


def reference_measurements(text):
    words, text = split_words(text), text or ""
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    line_counts = Counter(line for line in text.split("\n") if split_words(line))
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        sum(n - 1 for n in line_counts.values()),
        len(repeated_positions),
        base_failed,
    )


def test_job_matches_reference_metrics_in_one_pass(spark, tmp_path):
    rng = random.Random(1)
    fuzz_texts = [
        "".join(rng.choices("ab#é \n\n\r\t", k=rng.randrange(400))) for _ in range(500)
    ]
    rows = sample_rows("sf0.01", "documents", "doc_id", "text")
    rows += enumerate(
        [*EDGE_CASE_TEXTS, *fuzz_texts, generate_text(2, 400_000)], 10_000
    )

    ledger = jobs.quality_ledger(spark, write_documents(tmp_path, rows))

    assert_same_rows(
        ledger.select(ledger.columns[:7]),
        [(doc_id, *reference_measurements(text)) for doc_id, text in rows],
    )
    assert ledger.filter("base_failed AND kept").isEmpty()
    assert plan_of(ledger).count("ArrowEvalPython") == 1 and "Exchange" not in plan_of(
        ledger
    )


def test_each_rule_sets_its_own_bit(spark):
    docs = documents(
        spark,
        [
            (1, text, name)
            for name, text in [
                *FAILING_TEXTS.items(),
                ("", CLEAN_TEXT),
                ("too_short", None),
            ]
        ],
    )

    ledger = build_ledger(with_clashing_columns(docs)).select(
        "source", F.array_join(failed_rules(), ",")
    )

    assert_same_rows(
        ledger, [(name, name) for name in [*FAILING_TEXTS, "", "too_short"]]
    )


def test_policies_agree_with_labels(spark):
    ledger = jobs.quality_ledger(spark, data_dir("sf0.1")).filter("n_words >= 50")
    decisions = {
        doc_id: kept_flags
        for doc_id, *kept_flags in collect_rows(
            ledger.select("doc_id", "kept", CIVIL_POLICY.keeps())
        )
    }
    labels = [
        row
        for row in sample_rows("sf0.1", "labels", "doc_id", "quality", "toxic")
        if row[0] in decisions
    ]

    def retention_rate(policy_index, *label):
        kept_flags = [
            decisions[doc_id][policy_index]
            for doc_id, *doc_label in labels
            if tuple(doc_label) == label
        ]
        return sum(kept_flags) / len(kept_flags)

    assert retention_rate(0, 1, 0) >= 0.97 and retention_rate(0, 0, 0) <= 0.02
    # Over a third of the toxic samples contain no English insults, so a word blocklist cannot detect them.
    assert retention_rate(1, 1, 0) >= 0.97 and retention_rate(1, 1, 1) <= 0.4


def test_ablations_match_leave_one_rule_out_reference(spark, tmp_path):
    texts = [
        CLEAN_TEXT,
        *FAILING_TEXTS.values(),
        *EDGE_CASE_TEXTS,
        FAILING_TEXTS["mostly_digits"][:99],
        FAILING_TEXTS["insults"].upper(),
    ]
    input_dir = write_documents(tmp_path, enumerate(texts * 2))
    ledger = collect_rows(
        jobs.quality_ledger(spark, input_dir).select("failure_bits", "n_words")
    )

    expected = []
    for policy in POLICIES:
        baseline_sizes = [size for bits, size in ledger if not bits & policy.mask]
        for rule in policy.rules:
            other_rules = [other for other in policy.rules if other != rule]
            ablated_sizes = [
                size
                for bits, size in ledger
                if not any(bits >> other.bit & 1 for other in other_rules)
            ]
            failures = [bits for bits, _ in ledger if bits >> rule.bit & 1]
            implied_mask = sum(
                1 << other.bit
                for other in other_rules
                if all(bits >> other.bit & 1 for bits in failures)
            )
            metrics = (
                len(baseline_sizes),
                len(failures),
                len(ablated_sizes) - len(baseline_sizes),
                sum(ablated_sizes) - sum(baseline_sizes),
                implied_mask,
            )
            expected.append((policy.version, rule.name, *metrics))
    assert_same_rows(jobs.quality_rule_ablations(spark, input_dir), expected)


def test_evaluates_new_rules_without_text_column(spark):
    ledger = build_ledger(documents(spark, [(1, CLEAN_TEXT), (2, "few words")])).drop(
        "text"
    )

    result = evaluate_rules(ledger, [Rule(62, "wordy", "n_words > 100")])

    assert_same_rows(result.select("doc_id", "failure_bits"), [(1, 2**62), (2, 0)])
    with pytest.raises(ValueError, match="bit of its own"):
        evaluate_rules(ledger, [Rule(1, "one", "true"), Rule(1, "other", "true")])


def test_filtering_preserves_duplicate_rows_and_clashing_columns(spark):
    passing_rows = [
        (1, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (None, generate_text(3, 50), None),
    ]
    docs = with_clashing_columns(
        documents(spark, [*passing_rows, *enumerate(EDGE_CASE_TEXTS)])
    )

    filtered_df = drop_rejected(docs)

    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(filtered_df, with_clashing_columns(documents(spark, passing_rows)))


def test_empty_input_returns_empty_ledger_and_ablations(spark, tmp_path):
    input_dir = write_documents(tmp_path, [])

    assert (
        jobs.quality_ledger(spark, input_dir).isEmpty()
        and jobs.quality_rule_ablations(spark, input_dir).isEmpty()
    )
