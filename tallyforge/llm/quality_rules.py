"""Heuristic quality filters, backed by a ledger of per-document metrics and failure bitmasks.

Scanning the texts is the expensive step, so it happens once: the ledger stores the metrics and one
bit per failed rule. A policy is a named mask over those bits. Applying another policy or running a
rule ablation only requires the stored ledger.
"""

from __future__ import annotations

import operator
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.literals import inline_rows
from tallyforge.functions.names import as_columns
from tallyforge.llm.texts import text_udf, sanitise_text


class QualityMetrics(NamedTuple):
    """Per-document metrics stored in the ledger. Line counts exclude blank lines."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_bullet_lines: int
    n_ellipsis_lines: int
    n_capitals: int
    n_digits: int
    n_insults: int


@dataclass(frozen=True)
class Rule:
    """A SQL predicate over the metrics. Stored ledgers depend on ``bit``, so never reuse it for another rule."""

    bit: int
    name: str
    fails_when: str


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(3, "many_symbols", "100 * n_symbols > 20 * n_words"),
    Rule(4, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(5, "shouting", "100 * n_capitals > 40 * word_chars"),
    Rule(6, "mostly_digits", "100 * n_digits > 50 * word_chars"),
    Rule(7, "bullet_list", "n_lines >= 5 AND 100 * n_bullet_lines > 90 * n_lines"),
    Rule(8, "teaser_lines", "n_lines >= 5 AND 100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(9, "insults", "n_insults >= 2 AND 1000 * n_insults > 2 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rejection rules. Published versions are immutable; any change needs a new version."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        """The combined bitmask of this policy's rules."""
        return reduce(operator.or_, (1 << rule.bit for rule in self.rules), 0)

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return F.col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass this policy."""
        return self.failures() == 0


BASE_POLICY = Policy("v1-base", RULES[:2])
STANDARD_POLICY = Policy("v2-standard", RULES[:9])
CIVIL_POLICY = Policy("v3-civil", RULES[:10])
POLICIES = (BASE_POLICY, STANDARD_POLICY, CIVIL_POLICY)

# Markup and decorative characters, list item prefixes, and suffixes of truncated lines.
_SYMBOLS = b"#*$%&|<>"
_BULLETS = (b"- ", b"* ", "•".encode())
_ELLIPSES = (b"...", "…".encode())
# Common English insults.
_INSULTS = frozenset(
    b"cretin disgusting dumb idiot idiots imbecile jerk loser losers moron morons pathetic scum stupid trash ugly "
    b"worthless".split()
)
_NON_WORD_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))


def build_ledger(
    docs: DataFrame, *, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Add the :class:`QualityMetrics` columns and ``failure_bits``. Select them with the id to store the ledger.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines that duplicate an earlier
    line, and ``n_repeat_words`` the words covered by a trigram that occurs more than once in the text.

    A null or empty text gets 0 for every metric and fails only ``too_short``. Rows are processed
    independently, so ids and duplicate rows have no effect and no shuffle is needed.
    """
    schema = ", ".join(f"{name} long" for name in QualityMetrics._fields)
    metrics = text_udf(
        lambda texts: list(map(_compute_metrics, texts.to_pylist())), schema
    )(sanitise_text(text).cast("binary"))
    return evaluate_rules(
        docs.withColumns({name: metrics[name] for name in QualityMetrics._fields}),
        rules,
    )


def evaluate_rules(ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Compute ``failure_bits`` from the metrics, for example to try new thresholds on a stored ledger."""
    if len({rule.bit for rule in rules} & set(range(63))) < len(rules):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    bits = (
        F.when(F.expr(rule.fails_when), 1 << rule.bit).otherwise(0) for rule in rules
    )
    return ledger.withColumn("failure_bits", sum(bits, F.lit(0).cast("long")))


def failed_rules(rules: Sequence[Rule] = RULES) -> Column:
    """Decode ``failure_bits`` into an array of failed rule names."""
    return F.array_compact(
        F.array(
            *(
                F.when(F.getbit("failure_bits", F.lit(r.bit)) == 1, r.name)
                for r in rules
            )
        )
    )


def drop_rejected(
    docs: DataFrame, policy: Policy = STANDARD_POLICY, *, text: str = "text"
) -> DataFrame:
    """Return the rows that pass the policy, unchanged even if an input column has the same name as a metric."""
    wrapped = docs.select(
        F.struct(*as_columns(docs.columns)).alias("row"),
        sanitise_text(text).alias("text"),
    )
    return (
        build_ledger(wrapped, rules=policy.rules).filter(policy.keeps()).select("row.*")
    )


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute ablation statistics for each rule of each policy in a single pass over the ledger.

    Per ``policy`` and ``rule``: ``n_kept`` documents pass the policy, ``n_failed`` fail the rule, and
    disabling the rule would recover ``n_regained`` documents with ``words_regained`` words.
    ``always_with`` is the bitmask of the policy's other rules that fail whenever this one does. An
    empty ledger produces no rows.
    """
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    policy_rules = inline_rows(
        {
            "policy": policy.version,
            "mask": policy.mask,
            "rule": rule.name,
            "rule_bit": 1 << rule.bit,
        }
        for policy in policies
        for rule in policy.rules
    )
    failures = F.col("failure_bits").bitwiseAND(F.col("mask"))
    rule_bit = F.col("rule_bit")
    fails_rule = failures.bitwiseAND(rule_bit) != 0

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        bitmask_counts.select("*", policy_rules)
        .groupBy("policy", "rule")
        .agg(
            sum_if("n_docs", failures == 0).alias("n_kept"),
            sum_if("n_docs", fails_rule).alias("n_failed"),
            sum_if("n_docs", failures == rule_bit).alias("n_regained"),
            sum_if("n_words", failures == rule_bit).alias("words_regained"),
            F.coalesce(
                F.bit_and(F.when(fails_rule, failures.bitwiseXOR(rule_bit))), F.lit(0)
            ).alias("always_with"),
        )
    )


def _compute_metrics(text: bytes) -> QualityMetrics:
    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    normalised_words = text.lower().translate(None, string.punctuation.encode()).split()
    return QualityMetrics(
        n_words=len(words),
        word_chars=len(text) - count_bytes(_NON_WORD_BYTES),
        n_symbols=count_bytes(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_trigram_words(words),
        n_lines=len(lines),
        n_bullet_lines=sum(line.lstrip().startswith(_BULLETS) for line in lines),
        n_ellipsis_lines=sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
        n_capitals=count_bytes(string.ascii_uppercase.encode()),
        n_digits=count_bytes(string.digits.encode()),
        n_insults=sum(map(_INSULTS.__contains__, normalised_words)),
    )


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(counts.__getitem__, trigrams), np.int64, len(trigrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))
