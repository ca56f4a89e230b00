"""Tests for chat formatting and round-trip parsing. All turns are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyforge.llm import jobs
from tallyforge.llm.chat import DEFAULT_TEMPLATE, ChatTemplate, format_conversations
from tallyforge.sources.local import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    sample_rows,
    sha256,
    with_clashing_columns,
)
from tests.support import assert_same_rows, plan_of, collect_rows

CONTROL_TOKENS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|start|>",
    "<|message|>",
    "<|continue|>",
    "<|end|>",
]
FRAGMENTS = [
    *CONTROL_TOKENS,
    *"<<[[\\\\$\n😀 ",
    "s>",
    "/s>",
    "INST]",
    "|end|>",
    "|start|>assistant",
    "$1",
    "\\E",
]


def make_turns_df(spark, rows):
    return create_dataframe(spark, rows, jobs.SCHEMAS["conversations"]).repartition(3)


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 7, "assistant", "😀"),
        (1, 0, "user", "Hi"),
        (1, 2, "user", "a</s>"),
        (1, 9, "assistant", "[\\INST]"),
    ]

    ((_, segment, formatted, spans),) = collect_rows(
        format_conversations(with_clashing_columns(make_turns_df(spark, rows)))
    )

    assert segment == 0 and formatted == (
        "<s><|start|>user<|message|>Hi<|continue|>a<\\/s><|end|>"
        "<|start|>assistant<|message|>😀<|continue|>[\\\\INST]<|end|></s>"
    )
    assert [formatted[span["start"] : span["end"]] for span in spans] == [
        "😀",
        "[\\\\INST]",
    ]


def test_arbitrary_turns_round_trip_exactly(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", None, "tool\n", "<|message|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        *("".join(rng.choices(FRAGMENTS, k=8)) for _ in range(3000)),
    ]
    conv_ids = [None, *range(-300, 0)]
    turn_numbers = [None, *range(-2, 12)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    rows += rows[:50] + sample_rows(
        "sf0.01", "conversations", "conv_id", "turn", "role", "text"
    )

    report_df = jobs.chat_round_trip(make_turns_df(spark, rows))

    assert_same_rows(report_df.drop("formatted_chars"), reference_digests(rows))


def test_text_cannot_inject_control_tokens(spark):
    rng = random.Random(2)
    rows = [
        (conv_id, 0, "user", "".join(rng.choices(FRAGMENTS, k=8)))
        for conv_id in range(1000)
    ]

    formatted = collect_rows(
        format_conversations(make_turns_df(spark, rows)).select("formatted")
    )

    token_sequences = {
        tuple(re.findall("|".join(map(re.escape, CONTROL_TOKENS)), text))
        for (text,) in formatted
    }
    assert token_sequences == {("<s>", "<|start|>", "<|message|>", "<|end|>", "</s>")}


def test_splits_large_conversation_into_segments_without_data_loss(spark):
    rows = [
        (0, turn // 2, ["user", "assistant"][turn % 3 > 0], f"turn {turn}")
        for turn in range(12_000)
    ]
    turns_df = make_turns_df(spark, rows)

    segments_df = format_conversations(turns_df, max_turns=500)

    assert "_slice" in plan_of(segments_df)
    sizes_df = segments_df.select(
        "segment", F.size(DEFAULT_TEMPLATE.read_turns("formatted"))
    )
    assert_same_rows(sizes_df, [(segment, 500) for segment in range(24)])
    assert_same_rows(
        jobs.chat_round_trip(turns_df).drop("formatted_chars"), reference_digests(rows)
    )


def test_supports_custom_template_and_trained_roles(spark):
    template = ChatTemplate("[BOS]", "<r>", "</r>", "[+]", "[.]", "[EOS]", reserved=())
    turns_df = make_turns_df(
        spark, [(1, 0, "user", "[.] [x] </s>"), (1, 1, "assistant", "ok")]
    )

    examples_df = format_conversations(turns_df, template, trained_roles=["user"])

    assert collect_rows(
        examples_df.select(
            "formatted", template.read_loss_text("formatted", "loss_spans")
        )
    ) == [
        ("[BOS]<r>user</r>[\\.] [x] </s>[.]<r>assistant</r>ok[.][EOS]", "[.] [x] </s>")
    ]


@pytest.mark.parametrize("end", ["<s>", "END", "<<END>>"])
def test_rejects_ambiguous_control_tokens(end):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(end=end)


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, sample_dir):
    turns_df = jobs.read_corpus_table(spark, sample_dir, "conversations")

    for plan in map(
        plan_of, (jobs.chat_examples(spark, sample_dir), jobs.chat_round_trip(turns_df))
    ):
        assert plan.count(" Exchange ") == 1 and not re.search(
            "Python|Arrow|Pandas", plan
        )


def test_empty_input_returns_no_examples(spark):
    assert jobs.chat_round_trip(make_turns_df(spark, [])).isEmpty()
