"""Format conversations as training text with a loss mask, using only native Spark expressions.

A conversation's turns are collected as structs and sorted, consecutive turns with the same role are
merged into one message, and the results are concatenated with control tokens:

    <s><|start|>user<|message|>Hi<|continue|>Anyone?<|end|><|start|>assistant<|message|>Hello<|end|></s>

A control token inside a role or text is escaped by inserting a backslash after its opening bracket,
even if it is already escaped. This prevents text from injecting a turn, leaves other text unchanged,
and lets the turns be parsed back losslessly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.names import ColumnOrName, as_column
from tallyforge.functions.numbers import count_or_zero
from tallyforge.llm.texts import sanitise_text
from tallyforge.operators.series import with_series_features
from tallyforge.plans.windows import SlicedWindow

_BRACKETED_TOKEN_RE = re.compile(r"[<\[][^<>\[\]\\]+[>\]]")


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings. ``reserved`` lists further ones that a tokenizer would take for its own."""

    begin: str = "<s>"
    message_start: str = "<|start|>"
    text_start: str = "<|message|>"
    next_text: str = "<|continue|>"
    message_end: str = "<|end|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        # Allowing brackets only at the ends ensures that tokens cannot overlap or be formed by concatenation.
        if len(set(self._controls)) < len(self._controls) or not all(
            map(_BRACKETED_TOKEN_RE.fullmatch, self._controls)
        ):
            raise ValueError(
                "control strings must differ, and each must be a name within one pair of <> or []"
            )

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in the text."""
        return F.regexp_replace(text, self._opening_bracket, r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        return F.regexp_replace(text, self._opening_bracket + r"\\", "$1")

    def read_turns(self, formatted: ColumnOrName) -> Column:
        """Parse formatted text into the ``role`` and ``text`` of each turn, splitting merged turns."""

        def split_on_token(text: Column, token: str) -> Column:
            return F.split(text, rf"\Q{token}\E")

        def parse_message(message: Column) -> Column:
            role = F.substring_index(
                F.substring_index(message, self.text_start, 1), self.message_start, -1
            )
            texts = split_on_token(
                F.substring_index(message, self.text_start, -1), self.next_text
            )
            return F.transform(
                texts,
                lambda text: _build_turn_struct(
                    self.unescape(role), self.unescape(text)
                ),
            )

        messages = F.filter(
            split_on_token(as_column(formatted), self.message_end),
            lambda piece: piece != self.end,
        )
        return F.flatten(F.transform(messages, parse_message))

    def read_loss_text(
        self, formatted: ColumnOrName, loss_spans: ColumnOrName
    ) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""

        def extract_span(span: Column) -> Column:
            return self.unescape(
                as_column(formatted).substr(
                    span["start"] + 1, span["end"] - span["start"]
                )
            )

        return F.array_join(F.transform(as_column(loss_spans), extract_span), "")

    @property
    def _controls(self) -> list[str]:
        return [*astuple(self)[:-1], *self.reserved]

    @property
    def _opening_bracket(self) -> str:
        """Regex matching the opening bracket of a control token, escaped any number of times."""
        return (
            "("
            + "|".join(
                rf"\{token[0]}(?=\\*+\Q{token[1:]}\E)" for token in self._controls
            )
            + ")"
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    trained_roles: Sequence[str] = ("assistant",),
    max_turns: int = 512,
    id_column: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return one row per conversation with its ID, ``segment``, ``formatted`` and ``loss_spans``.

    The spans hold the ``start`` and ``end`` offsets of each text from ``trained_roles``. Conversations
    longer than ``max_turns`` are split into multiple rows, numbered from 0 by ``segment``, so that no
    task has to collect the entire conversation.

    Null roles and texts are treated as empty, and rows with a null ID form one conversation. Null turn
    numbers sort first, ties are broken by role and then text, and duplicate rows are preserved.
    """
    if max_turns < 1:
        raise ValueError(f"max_turns must be at least 1, got {max_turns}")
    df = turns.select(
        as_column(id_column), as_column(turn), sanitise_text(role), sanitise_text(text)
    )
    df = with_series_features(
        df.toDF("id", "turn", "role", "text"), ["id"], ["turn"], {"place": _turn_index}
    )
    grouped_df = df.groupBy(
        "id", F.floor(F.col("place") / max_turns).alias("segment")
    ).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "place",
                    *(template.escape(F.col(n)).alias(n) for n in ("role", "text")),
                )
            )
        )
    )
    merged_df = grouped_df.toDF("id", "segment", "turns").withColumn(
        "messages", _merge_consecutive_turns(F.col("turns"))
    )
    pieces_df = merged_df.withColumn(
        "pieces", _build_turn_segments(F.col("messages"), template, trained_roles)
    )
    rendered_turns = F.transform(
        "pieces", lambda piece: F.concat(piece["before"], piece["text"], piece["after"])
    )
    return pieces_df.select(
        F.col("id").alias(id_column),
        "segment",
        F.concat_ws(
            "", F.lit(template.begin), rendered_turns, F.lit(template.end)
        ).alias("formatted"),
        _compute_loss_spans(F.col("pieces"), len(template.begin)).alias("loss_spans"),
    )


def _turn_index(window: SlicedWindow) -> Column:
    """Return the turn's zero-based index in its conversation. Rows with the same turn number share a slice."""
    slice_row_number = window.local(
        F.row_number().over(window.forward.orderBy("turn", "role", "text"))
    )
    return count_or_zero(window.earlier(F.count("*"))) + slice_row_number - 1


def _build_turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into structs of ``role`` and ``texts``.

    The accumulator holds only the run boundaries because Spark copies it at every step.
    """

    def append_boundary(boundaries: Column, index: Column) -> Column:
        is_same_role = F.get(turns, index)["role"] == F.get(turns, index - 1)["role"]
        return F.when(is_same_role, boundaries).otherwise(
            F.array_append(boundaries, index)
        )

    def split_into_messages(boundaries: Column) -> Column:
        n_runs = F.size(boundaries) - 1
        return F.zip_with(
            F.slice(boundaries, 1, n_runs),
            F.slice(boundaries, 2, n_runs),
            build_message,
        )

    def build_message(start: Column, end: Column) -> Column:
        texts = F.slice(turns, start + 1, end - start)["text"]
        return F.struct(F.get(turns, start)["role"].alias("role"), texts.alias("texts"))

    return F.aggregate(
        F.sequence(F.lit(1), F.size(turns)),
        F.array(F.lit(0)),
        append_boundary,
        split_into_messages,
    )


def _build_turn_segments(
    messages: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Build one struct per turn with its text, the markup ``before`` and ``after`` it, and an ``is_trained`` flag."""

    def expand_message(message: Column) -> Column:
        header = F.concat(
            F.lit(template.message_start), message["role"], F.lit(template.text_start)
        )
        return F.transform(
            message["texts"],
            lambda text, index: F.struct(
                F.when(index == 0, header)
                .otherwise(template.next_text)
                .alias("before"),
                text.alias("text"),
                F.when(index == F.size(message["texts"]) - 1, template.message_end)
                .otherwise("")
                .alias("after"),
                message["role"].isin(*trained_roles).alias("is_trained"),
            ),
        )

    return F.flatten(F.transform(messages, expand_message))


def _compute_loss_spans(pieces: Column, start_offset: int) -> Column:
    def build_state(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("position"), spans.alias("spans"))

    def update_state(acc: Column, piece: Column) -> Column:
        start = acc["position"] + F.length(piece["before"])
        end = start + F.length(piece["text"])
        new_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        return build_state(
            end + F.length(piece["after"]),
            F.when(piece["is_trained"], new_spans).otherwise(acc["spans"]),
        )

    initial_state = build_state(
        F.lit(start_offset), F.array().cast("array<struct<start:int,end:int>>")
    )
    return F.aggregate(pieces, initial_state, update_state, lambda acc: acc["spans"])
