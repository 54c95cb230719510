"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# Matches a required fragment of each identifier pattern, so texts with no match can be skipped.
PREFILTER_PATTERN = r"@[A-Za-z0-9-]|\.[0-9]+\.[0-9]|\+[0-9]|[0-9](?:[ -]?[0-9]){11}"

# The lookbehinds are only for performance: they prevent rescanning a long run that already failed to match.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NEXT_EMAIL_PATTERN = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL_PATTERN.pattern)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile("[^0-9]")


class Span(NamedTuple):
    """An identifier's kind and its code point range [`start`, `end`) in the text."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _find_emails(text: str) -> Iterator[re.Match]:
    match = "@" in text and _NEXT_EMAIL_PATTERN.search(text)
    while match:
        yield match
        match = _EMAIL_PATTERN.match(text, match.end()) or _NEXT_EMAIL_PATTERN.search(
            text, match.end()
        )


def find_identifiers(text: str) -> Iterator[tuple[Span, str]]:
    """Yield (span, normalised value) for each kind's leftmost non-overlapping matches that pass validation."""
    for match in _find_emails(text):
        yield Span("email", *match.span()), match[0].lower()
    for match in _IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
        if all(len(octet) == 3 and octet <= "255" for octet in octets):
            yield Span("ip", *match.span()), ".".join(octets)
    for match in _CARD_PATTERN.finditer(text):
        if 12 <= len(
            digits := _NON_DIGIT_PATTERN.sub("", match[0])
        ) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span()), digits
    for match in _PHONE_PATTERN.finditer(text):
        if 9 <= len(digits := _NON_DIGIT_PATTERN.sub("", match[0])) <= 15:
            yield Span("phone", *match.span()), f"+{digits}"
