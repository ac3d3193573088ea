"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

The detectors run on both the original and the deobfuscated text. Matches from the second pass are
mapped back to their original offsets and merged with the first. No shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tallyhouse.llm.batches import map_texts
from tallyhouse.llm.deobfuscation import OBFUSCATION_PREFILTER, Deobfuscator

PII_TYPES = ("email", "ip", "card", "phone")

# If an email's local part is not followed by "@" and a domain, no match can start inside it either.
# (*SKIP) skips those positions, which keeps the search linear without changing the matches.
_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Every identifier, plain or obfuscated, matches this pattern. Other texts skip the detectors.
_PII_PREFILTER = f"[0-9@]|{OBFUSCATION_PREFILTER}"
_SPANS_SCHEMA = "array<struct<kind string, start long, end long, disguised boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": "int64", "end": "int64", "disguised": "bool"}
)


class Span(NamedTuple):
    """A PII match, as code point offsets into the original text. ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _is_valid(kind: str, candidate: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in candidate.split("."))
        return all((len(octet), octet) <= (3, "255") for octet in octets)
    digits = re.sub("[^0-9]", "", candidate)
    if kind == "card":
        return 16 <= len(digits) <= 19 and _passes_luhn(digits)
    return 8 <= len(digits) <= 15


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches per PII type. Invalid matches are not retried."""
    for kind, pattern in _PATTERNS.items():
        if kind != "email" or "@" in text:
            valid_matches = (
                match for match in pattern.finditer(text) if _is_valid(kind, match[0])
            )
            yield from ((kind, *match.span()) for match in valid_matches)


def find_spans(text: str, deobfuscator: Deobfuscator) -> list[Span]:
    """Return the PII spans in ``text``, sorted by type and then start offset."""
    plain_spans = set(_detect(text))
    normalised = deobfuscator(text)
    all_spans = set(plain_spans)
    if normalised.text != text:
        for kind, start, end in _detect(normalised.text):
            all_spans.add((kind, *normalised.source_span(start, end)))
    sorted_spans = sorted(all_spans, key=lambda span: (PII_TYPES.index(span[0]), span))
    return [Span(*span, disguised=span not in plain_spans) for span in sorted_spans]


def redact_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace spans with their PII type in brackets. Overlapping spans use the first one's type."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _iter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    indices = np.flatnonzero(
        pc.match_substring_regex(texts, _PII_PREFILTER).to_numpy(False)
    )
    return zip(indices, texts.take(indices).to_pylist())


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``disguised`` flag of each PII match.

    The full text is scanned, and null or empty text has no spans. Duplicate rows are preserved,
    empty input stays empty, and an existing ``spans`` column is replaced.
    """
    deobfuscator = Deobfuscator()

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans = [[]] * len(texts)
        for index, text in _iter_candidate_texts(texts):
            spans[index] = find_spans(text, deobfuscator)
        return pa.array(spans, pa.list_(_SPAN_ARROW_TYPE))

    return docs.withColumn("spans", map_texts(lambda: detect_batch, _SPANS_SCHEMA))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace every PII match in ``text`` with a placeholder such as ``[EMAIL]``.

    Null text stays null. All rows are preserved, and other columns are unchanged.
    """
    deobfuscator = Deobfuscator()

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for index, text in _iter_candidate_texts(texts):
            if spans := find_spans(text, deobfuscator):
                redacted[index] = redact_spans(text, spans)
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text", coalesce(map_texts(lambda: redact_batch, "string"), "text")
    )
