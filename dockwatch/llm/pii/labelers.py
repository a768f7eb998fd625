"""Labeling functions for weak supervision. Each votes 1 if a span looks like PII, -1 if not, or 0 to abstain."""

from __future__ import annotations

import ipaddress
import re

from dockwatch.llm.pii import gazetteers
from dockwatch.llm.pii.patterns import KINDS, Span, extract_digits, is_card_number

_WORD = re.compile(r"[^\W_]+")
_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 4

# Standard formats for each kind of PII.
_STANDARD_FORMATS = {
    "email": re.compile(r".+(@|[\[(]at[\])]).+"),
    "ip": re.compile(r"\d{1,3}(\.\d{1,3}){3}|(\w+:){7}\w+|\w{4}(:\w+)*::.+"),
    "card": re.compile(r"\d{4}([ .-])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}"),
    "phone": re.compile(
        r"\+.+|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}([.-])\d{3}\1\d{4}|0\d([ .]\d\d){4}"
    ),
    "national_id": re.compile(r"\d{3}-\d\d-\d{4}"),
    "iban": re.compile(r"\w{4}( \w{4}){3,}( \w+)?"),
    "address": re.compile(r"\d+( [^a-z]\w+)+"),
}
_NEVER_ISSUED_ID = re.compile(r"000|666|9|...00|.....0000")
_VALID_PHONE_PREFIX = re.compile(r"[2-9]\d\d[2-9]|0[1-9]")


def _vote(is_positive: bool) -> int:
    return 1 if is_positive else -1


def _words_before(text: str, span: Span) -> list[str]:
    return _WORD.findall(
        text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    )[-_CONTEXT_WORDS:]


def usual_format(text: str, span: Span) -> int:
    """Regex labeler: vote 1 if the span matches a standard format for its kind."""
    pattern = _STANDARD_FORMATS.get(span.kind)
    return int(bool(pattern and pattern.fullmatch(text, span.start, span.end)))


def validity(text: str, span: Span) -> int:
    """Regex labeler: validate the span against its kind's checksum or numbering rules."""
    value = text[span.start : span.end]
    match span.kind:
        case "card":
            return _vote(is_card_number(extract_digits(value)))
        case "iban":
            compact = value.replace(" ", "")
            return _vote(
                int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4]))
                % 97
                == 1
            )
        case "ip":
            try:
                return _vote(not ipaddress.ip_address(value).is_loopback)
            except ValueError:
                return -1
        case "phone":
            return (
                1
                if value.startswith("+")
                else -(not _VALID_PHONE_PREFIX.match(extract_digits(value)))
            )
        case "national_id":
            return -bool(_NEVER_ISSUED_ID.match(extract_digits(value)))
        case "secret":
            return -(len(set(value)) < 10)
    return 0


def gazetteer(text: str, span: Span) -> int:
    """Gazetteer labeler: look up parts of the span in lists of PII and non-PII indicators."""
    value = text[span.start : span.end]
    words = _WORD.findall(value.lower()) or [""]
    match span.kind:
        case "email":
            return int(words[-1] in gazetteers.TOP_LEVEL_DOMAINS)
        case "card":
            return _vote(value.startswith(gazetteers.CARD_PREFIXES))
        case "phone":
            return -extract_digits(value).startswith(gazetteers.TOLL_FREE_CODES)
        case "iban":
            return _vote(value[:2] in gazetteers.IBAN_COUNTRIES)
        case "secret":
            return int(value.startswith(gazetteers.KEY_PREFIXES))
        case "address":
            return int(words[-1] in gazetteers.STREET_WORDS)
        case "name" if gazetteers.PLACE_WORDS.intersection(words):
            return -1
        case "name":
            has_honorific = any(
                word.title() in gazetteers.HONORIFICS for word in words[:-1]
            )
            return int(
                has_honorific or not gazetteers.GIVEN_NAMES.isdisjoint(words[:-1])
            )
    return 0


def cue_words(text: str, span: Span) -> int:
    """Context labeler: vote by the nearest preceding cue word, 1 for the span's kind or -1 for a non-PII identifier."""
    for word in reversed(_words_before(text, span)):
        if (
            word in gazetteers.POSITIVE_CUES[span.kind]
            or word in gazetteers.NEGATIVE_CUES
        ):
            return _vote(word not in gazetteers.NEGATIVE_CUES)
    return 0


def embedding(text: str, span: Span) -> int:
    """Context labeler: vote -1 if the span is part of a longer identifier or path."""
    adjacent_chars = (
        text[max(span.start - 1, 0) : span.start] + text[span.end : span.end + 1]
    )
    return -any(char.isalnum() or char in "/_" for char in adjacent_chars)


LABELERS = (usual_format, validity, gazetteer, cue_words, embedding)

_LENGTH_CLASSES = 8
_CHAR_CLASSES = ("\n", " \t", "\"'", ":=", ".,;!?")
FEATURE_CARDINALITIES = (
    _LENGTH_CLASSES,
    len(_CHAR_CLASSES) + 1,
    len(_CHAR_CLASSES) + 1,
)


def _char_class(char: str) -> int:
    return next(
        (index for index, chars in enumerate(_CHAR_CLASSES) if char in chars),
        len(_CHAR_CLASSES),
    )


def extract_span_features(text: str, span: Span) -> tuple[int, ...]:
    """Return a span's feature vector: kind, base flag, labeler votes, length bucket and adjacent character classes.

    Each feature has a small fixed range, so the number of distinct vectors is bounded regardless of corpus size.
    """
    kind_index = KINDS.index(span.kind)
    length_bucket = min((span.end - span.start) // 6, _LENGTH_CLASSES - 1)
    adjacent_chars = (
        text[max(span.start - 1, 0) : span.start],
        text[span.end : span.end + 1],
    )
    votes = (labeler(text, span) for labeler in LABELERS)
    return (
        kind_index,
        int(span.base),
        *votes,
        length_bucket,
        *map(_char_class, adjacent_chars),
    )
