"""Detect and redact personal data (PII) using anchor expansion.

A single Aho-Corasick pass over each text finds the anchors: at-signs, plus signs, digits, URL schemes
and keywords such as "IBAN". At each anchor, a small parser expands to the candidate's boundaries and
validates it. Text without anchors is never parsed and backward scans are limited, so runtime is
linear in the text length. No shuffle is required.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.names import as_column
from tallyforge.llm.texts import mask_spans, text_udf, sanitise_text

# The four common PII kinds in standard format, their variant formats, and the kinds that need context.
PLAIN_KINDS = ("email", "ip", "card", "phone")
VARIANT_KINDS = ("spelled_email", "ipv6", "embedded_card", "local_phone")
KINDS = (
    *PLAIN_KINDS,
    *VARIANT_KINDS,
    "street_address",
    "url_account",
    "iban",
    "ssn",
    "account",
)

Span = tuple[str, int, int]
# A parser takes the text, the anchor's start and end offsets, and its previous scan position. It returns
# the valid spans and its updated scan position.
Parser = Callable[[str, int, int, int], tuple[list[Span], int]]

# Parsers apply these patterns only around an anchor, never to the full text.
_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_DOMAIN_RE = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_OBFUSCATED_DOMAIN_RE = re.compile(
    r"(?ai) ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)+"
)
_IPV4_CANDIDATE_RE = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?")
_HEX_GROUPS_RE = re.compile(r"[0-9A-Fa-f:]*")
_DIGIT_GROUPS_RE = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_CARD_NUMBER_RE = re.compile(
    r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"
)
_PHONE_NUMBER_RE = re.compile(r"[0-9][ ().0-9-]+[0-9]")
_URL_USERINFO_RE = re.compile(r"[^\s/@?#]++(?=@)")
_STREET_PREFIX_RE = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'.-]{0,19}|[0-9]{1,3}[a-z]{2})){1,3}\Z"
)
_MAX_STREET_PREFIX_LENGTH = 70
_KEYWORD_SEPARATOR_RE = re.compile(
    r"(?ai)\.?(?: ?(?:number|no\.?|nr\.?|id))?(?: is)?[ :#=]{1,4}"
)


def find_personal_data(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add ``personal_data``: each match's ``kind``, ``start`` and ``end``, sorted by start and then ``KINDS`` order.

    Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. A candidate
    that fails validation is not retried as the same kind. Null and empty texts have no matches. Rows
    are processed independently, so IDs and duplicate rows do not affect the result.
    """
    detect_udf = text_udf(
        lambda texts: [spans for _, spans in _scan(texts)],
        "array<struct<kind:string,start:int,end:int>>",
    )
    return docs.withColumn("personal_data", detect_udf(sanitise_text(text)))


def redact_personal_data(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Replace each match with a placeholder for its kind, such as ``[EMAIL]``. Preserves all rows and null texts."""
    redact_udf = text_udf(
        lambda texts: [mask_spans(doc_text, spans) for doc_text, spans in _scan(texts)],
        "string",
    )
    return docs.withColumn(
        text, F.when(as_column(text).isNotNull(), redact_udf(sanitise_text(text)))
    )


def _scan(texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
    automaton = ahocorasick.Automaton()
    for parser, anchors in _PARSER_ANCHORS.items():
        for anchor in anchors:
            automaton.add_word(
                anchor, [*automaton.get(anchor, []), (parser, len(anchor))]
            )
    automaton.make_automaton()

    for text in texts.to_pylist():
        # Unlike str.lower, this only lowercases A-Z, so character offsets are preserved.
        lowercase_text = text.encode().lower().decode()
        spans = []
        scan_positions = dict.fromkeys(_PARSER_ANCHORS, 0)
        for last_index, parsers in automaton.iter(lowercase_text):
            for parser, length in parsers:
                if last_index + 1 - length >= scan_positions[parser]:
                    matches, scan_positions[parser] = parser(
                        text,
                        last_index + 1 - length,
                        last_index + 1,
                        scan_positions[parser],
                    )
                    spans += matches
        yield text, sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _scan_left(
    text: str, position: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while position > floor and text[position - 1] in allowed_chars:
        position -= 1
    return position


def _make_email_parser(kind: str, domain_re: re.Pattern) -> Parser:
    """Build a parser that matches a local part before the anchor and a domain of at least two labels after it."""

    def parse(text: str, start: int, end: int, floor: int) -> tuple[list[Span], int]:
        email_start = _scan_left(text, start, floor, _LOCAL_PART_CHARS)
        domain = domain_re.match(text, end)
        return (
            ([(kind, email_start, domain.end())], domain.end())
            if domain and email_start < start
            else ([], floor)
        )

    return parse


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> tuple[list[Span], int]:
    end = _IPV4_CANDIDATE_RE.match(text, start).end()
    octets = text[start:end].split(".")
    is_valid = len(octets) == 4 and all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets
    )
    return [("ip", start, end)] if is_valid else [], end


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> tuple[list[Span], int]:
    """Parse an IPv6 address, requiring at least three groups to avoid matching scoped names in source code."""
    start, end = (
        _scan_left(text, start, floor, _IPV6_CHARS),
        _HEX_GROUPS_RE.match(text, end).end(),
    )
    groups = [group for group in text[start:end].split(":") if group]
    if (
        len(groups) < 3
        or text[start - 1 : start].isalnum()
        or text[end : end + 1].isalnum()
    ):
        return [], end
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return [], end
    return [("ipv6", start, end)], end


def _parse_card(text: str, start: int, end: int, floor: int) -> tuple[list[Span], int]:
    """Parse the digit groups as one card number, or else find card numbers next to other digits (e.g. an expiry date)."""
    end = _DIGIT_GROUPS_RE.match(text, start).end()
    if _is_valid_card_number(text[start:end]):
        return [("card", start, end)], end
    candidates = _CARD_NUMBER_RE.finditer(text, start, end)
    return [
        ("embedded_card", *match.span())
        for match in candidates
        if _is_valid_card_number(match[0])
    ], end


def _parse_phone(text: str, start: int, end: int, floor: int) -> tuple[list[Span], int]:
    match = _PHONE_NUMBER_RE.match(text, end)
    return (
        [("phone", start, match.end())]
        if match and 10 <= len(_extract_digits(match[0])) <= 15
        else []
    ), end


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> tuple[list[Span], int]:
    """Parse a house number and up to three capitalised words before a suffix such as "Street"."""
    prefix = _STREET_PREFIX_RE.search(
        text, max(floor, start - _MAX_STREET_PREFIX_LENGTH), start
    )
    if not prefix or text[end : end + 1].isalnum():
        return [], floor
    return [("street_address", prefix.start(), end)], end


def _parse_url_account(
    text: str, start: int, end: int, floor: int
) -> tuple[list[Span], int]:
    userinfo = _URL_USERINFO_RE.match(text, end)
    return [("url_account", *userinfo.span())] if userinfo else [], end


def _make_keyword_parser(
    kind: str, pattern: str, valid_length: Callable[[str], int] = len
) -> Parser:
    """Build a parser for a value that follows a keyword starting at a word boundary.

    ``valid_length`` returns the length of the value's valid prefix, or 0 if there is none.
    """
    value_re = re.compile(f"(?ai)(?:{pattern})(?![a-z0-9])")

    def parse(text: str, start: int, end: int, floor: int) -> tuple[list[Span], int]:
        separator = (
            None
            if text[start - 1 : start].isalnum()
            else _KEYWORD_SEPARATOR_RE.match(text, end)
        )
        match = separator and value_re.match(text, separator.end())
        if not (match and (length := valid_length(match[0]))):
            return [], floor
        return [(kind, match.start(), match.start() + length)], match.start() + length

    return parse


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _is_valid_card_number(text: str) -> bool:
    """Return whether the text has 14 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(text)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10
        == 0
    )


def _valid_iban_length(text: str) -> int:
    """Return the length of the longest prefix of complete groups that passes the mod-97 check, or 0.

    Prefixes are checked because the candidate may include short words that follow the IBAN.
    """
    while len(compact := text.replace(" ", "")) >= 15:
        if (
            int(
                "".join(
                    str(int(character, 36)) for character in compact[4:] + compact[:4]
                )
            )
            % 97
            == 1
        ):
            return len(text)
        text = text.rpartition(" ")[0]
    return 0


_PARSER_ANCHORS: dict[Parser, tuple[str, ...]] = {
    _make_email_parser("email", _DOMAIN_RE): ("@",),
    _make_email_parser("spelled_email", _OBFUSCATED_DOMAIN_RE): (
        "[at]",
        "(at)",
        " [at]",
        " (at)",
    ),
    _parse_ipv4: tuple(string.digits),
    _parse_ipv6: tuple(f"{digit}:" for digit in string.digits),
    _parse_card: tuple(string.digits),
    _parse_phone: ("+",),
    _parse_street_address: (" street", " avenue", " road", " boulevard", " lane"),
    _parse_url_account: ("://",),
    _make_keyword_parser("local_phone", r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14}"): (
        "tel",
        "telephone",
        "phone",
        "mobile",
        "fax",
    ),
    _make_keyword_parser(
        "iban",
        r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]{4}){2,7}(?: ?[a-z0-9]{1,3})?",
        _valid_iban_length,
    ): ("iban",),
    _make_keyword_parser(
        "ssn", r"(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}"
    ): ("ssn", "social security"),
    _make_keyword_parser("account", r"[0-9](?:-?[0-9]){5,16}"): ("account", "acct"),
}
