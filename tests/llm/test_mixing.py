"""Test source mixing against a reference implementation that iteratively redistributes excess budget."""

from __future__ import annotations

import re
from collections import Counter
from itertools import cycle

import pytest

from tallyforge.llm import jobs, lookups
from tallyforge.llm.mixing import SourceMixture
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
    write_documents,
)
from tests.support import assert_same_rows, plan_of, collect_rows, settings

# The last two distinct names sort differently by code point than by UTF-16 code unit.
SOURCES = ["hot"] * 12 + [None, None, "", "Z", "Z", "src10", "src2", "￮", "😀", "😀"]
ROWS = [
    (doc_id, generate_text(doc_id, 5 + doc_id * 7 % 60), source)
    for doc_id, source in zip(range(440), cycle(SOURCES))
]
ROWS += [
    (doc_id, text, "Z")
    for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 3000)], 1000)
] + [(2000, None, "wordless")]


def reference_targets(rows, weights=None, total_share=1.5, max_epochs=2):
    sizes = words_per_source((source, text) for _, text, source in rows)
    weights = weights or dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    targets = dict.fromkeys(sizes, 0.0)
    uncapped_sources = {name for name in sizes if weights.get(name)}
    excess = total_share * sum(sizes.values())
    while excess and uncapped_sources:
        words_per_weight = excess / sum(weights[name] for name in uncapped_sources)
        excess = 0
        for name in list(uncapped_sources):
            targets[name] += words_per_weight * weights[name]
            if targets[name] > max_epochs * sizes[name]:
                excess += targets[name] - max_epochs * sizes[name]
                targets[name] = max_epochs * sizes[name]
                uncapped_sources.remove(name)
    return targets


def words_per_source(rows):
    word_counts = Counter()
    for source, text in rows:
        word_counts[source] += len(split_words(text))
    return word_counts


@pytest.fixture(scope="module")
def mix(spark):
    return SourceMixture(
        with_clashing_columns(documents(spark, ROWS)), **jobs.MIX_SETTINGS
    )


def test_plan_allocates_each_source_budget_in_key_order(mix):
    plan = collect_rows(
        mix.plan.select(
            "source",
            "key",
            "doc_id",
            "size",
            "source_size",
            "target",
            "offset",
            "taken",
        )
    )

    assert {row[2]: row[3] for row in plan} == {
        doc_id: len(split_words(text)) for doc_id, text, _ in ROWS
    }
    for source, target in reference_targets(ROWS).items():
        _, _, _, sizes, totals, targets, offsets, taken = zip(
            *sorted(r for r in plan if r[0] == source), strict=True
        )
        expected = [0] * len(sizes)
        remaining = int(target + 0.5)
        for i in [*range(len(sizes))] * 2:
            expected[i] += min(remaining, sizes[i])
            remaining -= min(remaining, sizes[i])
        assert set(totals) == {sum(sizes)} and targets == pytest.approx(
            [target] * len(sizes)
        )
        assert list(offsets) == [sum(sizes[:i]) for i in range(len(sizes))]
        assert list(taken) == expected


def test_job_is_independent_of_partitioning_and_uses_no_python_udfs(
    spark, mix, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ENTRIES", 0)

    with settings(spark, {"spark.sql.shuffle.partitions": 37}):
        result = jobs.source_mix(spark, write_documents(tmp_path, reversed(ROWS)))

    assert not re.search("Python|Arrow|Pandas|SinglePartition", plan_of(result))
    assert_same_rows(result, mix.plan.select(result.columns))


def test_sampled_documents_match_planned_word_counts(mix):
    sampled_df = mix.documents()

    planned_counts = {
        doc_id: n_words
        for doc_id, n_words in collect_rows(mix.plan.select("doc_id", "taken"))
        if n_words
    }
    texts = {doc_id: text or "" for doc_id, text, _ in ROWS}
    rows = collect_rows(sampled_df.select("doc_id", "text"))
    assert +words_per_source(rows) == planned_counts
    assert all(texts[doc_id].startswith(text or "") for doc_id, text in rows)
    assert collect_rows(sampled_df.select("epoch", "match", "size").distinct()) == [
        ("extra",) * 3
    ]


def test_whole_document_mode_rounds_to_nearest_copy_count(mix):
    copy_counts = Counter(
        collect_rows(mix.documents(whole=True).select("doc_id", "text", "source"))
    )

    planned = {
        doc_id: (size, taken)
        for doc_id, size, taken in collect_rows(
            mix.plan.select("doc_id", "size", "taken")
        )
    }
    assert set(copy_counts) <= set(ROWS) and max(copy_counts.values()) == 2
    for row in ROWS:
        size, taken = planned[row[0]]
        assert not size or copy_counts[row] == int(taken / size + 0.5)


def test_handles_named_weights_duplicate_rows_and_null_ids(spark):
    rows = (
        [(1, "a b c", "twice")] * 2
        + [(None, generate_text(n, 10), None) for n in range(9)]
        + [(2, "d e", "unweighted")]
    )
    weights = {"twice": 50, None: 1, "absent": 4}

    plan = SourceMixture(
        documents(spark, rows), weights, total_share=0.5, max_epochs=3.5
    ).plan

    assert plan.count() == len(rows)
    assert dict(collect_rows(plan.groupBy("source").sum("taken"))) == pytest.approx(
        reference_targets(rows, weights, 0.5, 3.5)
    )


def test_oversized_budget_caps_every_source_at_max_epochs(spark):
    mix = SourceMixture(
        documents(spark, [(1, "a b c", "x"), (2, "d", "y")]), [1], total_share=9
    )

    assert_same_rows(mix.targets.select("source", "target"), [("x", 6.0), ("y", 2.0)])


def test_empty_input_returns_empty_mix(spark):
    mix = SourceMixture(documents(spark, []), [1])

    assert mix.plan.isEmpty() and mix.documents().isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        SourceMixture(documents(spark, []), {"x": -1})
