"""Find candidate PII spans in text with regular expressions.

*Base* spans match a strict pattern, pass its validation and always count as PII. The looser patterns
only generate candidates for the labelers to vote on. Every pattern scans a text in linear time.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from dockwatch.llm.pii.gazetteers import HONORIFICS, KEY_PREFIXES, STREET_WORDS

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret", "address", "name")


class Span(NamedTuple):
    """A range of code points, end exclusive."""

    kind: str
    start: int
    end: int
    base: bool


_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Prefilter: every number that the patterns below can match lies inside a single match of this pattern.
_NUMERIC_REGION = re.compile(r"[0-9+(][0-9+() .-]{5,}")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_AMERICAN_PHONE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}"
_FRENCH_PHONE = r"0[1-9](?:[ .][0-9]{2}){4}"
_LOOSE_NUMBER_PATTERNS = {
    "card": re.compile(
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"
    ),
    "phone": re.compile(rf"(?<![0-9])(?:{_AMERICAN_PHONE}|{_FRENCH_PHONE})(?![0-9])"),
    "national_id": re.compile(r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
}

_NAME_WORD = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
_PATTERNS_WITH_DIGITS = {
    "ip": re.compile(
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    "iban": re.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "secret": re.compile(
        rf"\b(?:(?:{'|'.join(KEY_PREFIXES)})[A-Za-z0-9_-]{{16,200}}|[0-9A-Fa-f]{{32,128}}\b)"
    ),
    "address": re.compile(
        rf"\b[0-9]{{1,5}} (?:{_NAME_WORD} ){{1,3}}(?i:{'|'.join(STREET_WORDS)})\b"
    ),
}
_DIGIT = re.compile(r"[0-9]")
_DIGIT_CONTEXT_CHARS = 220

_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"
_OBFUSCATED_EMAIL = re.compile(
    rf"\b[A-Za-z0-9._%+-]{{1,64}}{_AT}[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}}){{1,5}}"
)
_HONORIFIC_LOOKBEHIND = "|".join(f"(?<={title})" for title in HONORIFICS)
_NAME = re.compile(
    rf"{_NAME_WORD}(?:(?=\.)(?:{_HONORIFIC_LOOKBEHIND})\.)?(?: {_NAME_WORD}){{1,2}}\b"
)


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return _NOT_DIGIT.sub("", text)


def is_card_number(digits: str) -> bool:
    """Return whether the string has 13 to 19 digits and passes the Luhn check."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (
        13 <= len(digits) <= 19
        and (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
    )


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


_BASE_NUMBER_RULES = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, lambda text: is_card_number(extract_digits(text))),
    ("phone", _PHONE, lambda text: 9 <= len(extract_digits(text)) <= 15),
)


def _find_emails(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping email addresses. Matching starts at ``@`` to avoid rescanning long words."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_MAILBOX_CHARS))
        if start < domain.start():
            yield Span("email", start, domain.end(), True)
        min_start = domain.end() if start < domain.start() else domain.start()


def _find_digit_regions(text: str) -> Iterator[tuple[int, int]]:
    """Yield disjoint ranges covering every digit and its surrounding context, so most prose can be skipped."""
    end = 0
    while digit := _DIGIT.search(text, end):
        start = max(digit.start() - _DIGIT_CONTEXT_CHARS, end)
        end = digit.end() + _DIGIT_CONTEXT_CHARS
        while _DIGIT.search(
            text, end - _DIGIT_CONTEXT_CHARS, end + _DIGIT_CONTEXT_CHARS
        ):
            end += _DIGIT_CONTEXT_CHARS
        yield start, end


def find_candidate_spans(text: str) -> list[Span]:
    """Return all base spans plus the loose matches not contained in a base span, sorted by kind and start."""
    spans = list(_find_emails(text)) if "@" in text else []
    if "at]" in text or "at)" in text:
        spans += (
            Span("email", *match.span(), False)
            for match in _OBFUSCATED_EMAIL.finditer(text)
        )
    digit_regions = list(_find_digit_regions(text))
    for region in digit_regions:
        for kind, pattern in _PATTERNS_WITH_DIGITS.items():
            spans += (
                Span(kind, *match.span(), False)
                for match in pattern.finditer(text, *region)
            )
    for numeric_region in _NUMERIC_REGION.finditer(
        text, digit_regions[0][0] if digit_regions else len(text)
    ):
        for kind, pattern, is_valid in _BASE_NUMBER_RULES:
            matches = pattern.finditer(text, *numeric_region.span())
            spans += (
                Span(kind, *match.span(), True)
                for match in matches
                if is_valid(match[0])
            )
        for kind, pattern in _LOOSE_NUMBER_PATTERNS.items():
            spans += (
                Span(kind, *match.span(), False)
                for match in pattern.finditer(text, *numeric_region.span())
            )
    spans += (Span("name", *match.span(), False) for match in _NAME.finditer(text))

    candidates, max_base_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, not span.base)):
        if span.base or span.end > max_base_end:
            candidates.append(span)
        max_base_end = max(max_base_end, span.end * span.base)
    return sorted(
        candidates, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )
