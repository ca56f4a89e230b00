"""Detect leaked credentials by matching their parts and correlating nearby matches.

A working credential has up to three parts: an access identifier, a secret and an endpoint. Strong
patterns are sufficient evidence on their own. Others, such as a username, a short password or a URL,
are common and mostly harmless. These weak matches are reported only if a complementary part occurs
nearby in the same scope: a secret needs an identifier or an endpoint, and vice versa.

Each text is scanned once. Only the candidates' positions are shuffled, for an interval join.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.names import as_column, as_columns
from tallyforge.llm.lookups import join_lookup, unique_column_name
from tallyforge.llm.texts import mask_spans, text_udf, sanitise_text
from tallyforge.plans.workspace import materialize


@dataclass(frozen=True)
class CredentialPattern:
    """A regex for one kind of credential part. The pattern must be valid in both RE2 and ``re``.

    The reported span is the named group ``part``, or the whole match if there is no such group. A match
    is dropped unless ``check`` matches at the start of the group ``value``, which defaults to that span.
    """

    kind: str
    role: str
    pattern: str
    check: str = ""
    is_strong: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""(?P<part>[^\s"',;&]{3,})"""
_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_SECRET_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        rf"(?i)(?:{_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}(?P<value>{_SECRET_CHAR_PATTERN}+)",
        ".{12}",
        True,
    ),
    CredentialPattern("access", "identifier", r"AKIA[A-Z0-9]+", ".{18}", True),
    CredentialPattern("hex", "secret", r"[0-9a-f]{16,}", is_strong=True),
    CredentialPattern("session_access", "identifier", r"\bASIA[A-Z0-9]{16}\b"),
    CredentialPattern(
        "user",
        "identifier",
        rf"(?i)(?:\b|_)(?:user(?:[_ ]?(?:name|id))?|uid|login|client_?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    CredentialPattern("url_user", "identifier", r"://(?P<part>[^\s/:@]+):[^\s/@]+@"),
    CredentialPattern(
        "password",
        "secret",
        rf"(?i)(?:{_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        rf"(?!{_SECRET_CHAR_PATTERN}{{12}}|[$<{{*])",
    ),
    CredentialPattern(
        "key",
        "secret",
        rf"(?i)(?:\b|_)(?:pwd|pass|(?:access|account|secret)_?key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        "[^$<{*]",
    ),
    CredentialPattern("url_password", "secret", r"://[^\s/:@]*:(?P<part>[^\s/@]+)@"),
    CredentialPattern(
        "random",
        "secret",
        r"[A-Za-z0-9+/]{32,}={0,2}",
        r"(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9]).{32,128}$",
    ),
    CredentialPattern(
        "url",
        "endpoint",
        r"://(?:[^\s/@]+@)?(?P<part>[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*(?::[0-9]+)?)",
    ),
    CredentialPattern(
        "host",
        "endpoint",
        rf"(?i)(?:\b|_)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        "(?!.*://)",
    ),
)
STRONG_KINDS = tuple(rule.kind for rule in CREDENTIAL_PATTERNS if rule.is_strong)

# A scope ends at a blank line, and before a line that is a [section] heading or a --- rule.
_SCOPE_END_RE = re.compile(r"\n(?=[ \t]*+(?:\[[^\]\n]*+\]|-{3,}+)?[ \t\r]*+\n)")
_MATCHES_SCHEMA = "array<struct<start:int,shape:int,end:int,kind:string,role:string,is_strong:boolean,scope:int>>"
_DOCUMENT_KEY = ["id", "version"]


def find_secrets(
    docs: DataFrame,
    *,
    reach: int = 256,
    id_column: str = "doc_id",
    text: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Add an ``output`` array of findings, sorted by start offset and then by ``CREDENTIAL_PATTERNS`` order.

    Each finding has ``kind``, ``start``, ``end``, ``role`` and ``partners``, which lists the roles of
    complementary matches within ``reach`` characters in the same scope. Matches of the same kind
    are leftmost and non-overlapping.

    Null and empty texts have no findings. Findings depend only on the row's text, even when IDs are
    null or duplicated, and all input rows are preserved.
    """
    if reach < 1:
        raise ValueError(f"reach must be at least 1, got {reach}")
    join_keys = {"id": as_column(id_column), "version": F.xxhash64(as_column(text))}
    scanned_df = docs.select(
        *(value.alias(name) for name, value in join_keys.items()),
        F.inline(
            text_udf(_find_candidate_matches, _MATCHES_SCHEMA)(sanitise_text(text))
        ),
    )
    candidates = materialize(scanned_df.distinct(), "credential-parts")

    confirmed_df = _join_nearby_matches(candidates, reach).filter(
        F.col("is_strong") | (F.size("partners") > 0)
    )
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("start", "shape", "kind", "end", "role", "partners"))
    )
    fields = ("kind", "start", "end", "role", "partners")
    findings = F.transform(
        sorted_matches,
        lambda match: F.struct(*(match[name].alias(name) for name in fields)),
    )
    joined_df, lookup = join_lookup(
        docs,
        join_keys,
        confirmed_df.groupBy(*_DOCUMENT_KEY).agg(findings.alias("finds")),
        candidates.count(),
    )
    return joined_df.select(
        *as_columns(docs.drop(output).columns),
        F.coalesce(lookup["finds"], F.array()).alias(output),
    )


def redact_secrets(
    docs: DataFrame, *, reach: int = 256, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Replace each finding with its kind in brackets. All rows are preserved, and null text remains null."""

    def redact_batch(texts: pa.Array, findings: pa.Array) -> list[str]:
        spans = (
            [(match["kind"], match["start"], match["end"]) for match in matches]
            for matches in findings.to_pylist()
        )
        return list(map(mask_spans, texts.to_pylist(), spans))

    findings_column = unique_column_name(docs, "secrets")
    redacted = F.when(
        as_column(text).isNotNull(),
        text_udf(redact_batch, "string")(sanitise_text(text), findings_column),
    )
    findings_df = find_secrets(
        docs, reach=reach, id_column=id_column, text=text, output=findings_column
    )
    return findings_df.withColumn(text, redacted).drop(findings_column)


def _join_nearby_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Add ``partners`` using an interval join, implemented as an equi-join on buckets of ``reach`` characters.

    Only a few matches fit in a bucket, so join fan-out stays low even for text that is full of keys.
    """

    def explode_buckets(margin: int) -> Column:
        first = F.floor((F.col("start") - margin) / reach)
        last = F.floor((F.col("end") + margin) / reach)
        return F.explode(F.sequence(first, last)).alias("stretch")

    left = matches.select("*", explode_buckets(reach)).alias("own")
    right = matches.select("*", explode_buckets(0)).alias("other")
    join_conditions = [
        *(
            F.col(f"own.{key}").eqNullSafe(F.col(f"other.{key}"))
            for key in (*_DOCUMENT_KEY, "scope", "stretch")
        ),
        (F.col("own.role") == "secret") != (F.col("other.role") == "secret"),
        (
            F.greatest("own.start", "other.start") - F.least("own.end", "other.end")
        ).between(0, reach),
    ]
    grouped = left.join(right, join_conditions, "left").groupBy(
        *(f"own.{name}" for name in matches.columns)
    )
    return grouped.agg(F.sort_array(F.collect_set("other.role")).alias("partners"))


def _find_candidate_matches(texts: pa.Array) -> list[list[tuple]]:
    """Return each text's candidate matches. Arrow prefilters the batch so ``re`` only scans the few matching texts."""
    patterns_by_row = defaultdict(list)
    for pattern_index, rule in enumerate(CREDENTIAL_PATTERNS):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            patterns_by_row[row].append(pattern_index)
    return [
        (
            _match_patterns(texts[row].as_py(), patterns_by_row[row])
            if row in patterns_by_row
            else []
        )
        for row in range(len(texts))
    ]


def _match_patterns(text: str, pattern_indices: list[int]) -> list[tuple]:
    scope_ends = [match.start() for match in _SCOPE_END_RE.finditer(text)]
    candidates = []
    for pattern_index in pattern_indices:
        rule = CREDENTIAL_PATTERNS[pattern_index]
        for match in re.finditer(rule.pattern, text, re.ASCII):
            groups = match.groupdict()
            start, end = match.span("part" if "part" in groups else 0)
            if re.match(rule.check, groups.get("value", text[start:end])):
                scope = bisect_right(scope_ends, start)
                candidates.append(
                    (
                        start,
                        pattern_index,
                        end,
                        rule.kind,
                        rule.role,
                        rule.is_strong,
                        scope,
                    )
                )
    return candidates
