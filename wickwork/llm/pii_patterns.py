"""Regex and checksum detection of PII in standard formats."""

import re

from wickwork.llm.char_tagger import Span

# The email and IP patterns also consume prefixes that never complete an address, to avoid rescanning long ones.
# `is_valid` rejects these partial matches.
PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
    ),
    "ip": re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
KINDS = tuple(PATTERNS)

_PREFILTER_CHARS = {
    "email": "@",
    "ip": "0123456789",
    "card": "0123456789",
    "phone": "+",
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if any(character in text for character in _PREFILTER_CHARS[kind])
        for match in pattern.finditer(text)
        if is_valid(kind, match[0])
    ]


def is_valid(kind: str, value: str) -> bool:
    """Check whether a value is valid for its kind, regardless of formatting. Kinds without a pattern always pass."""
    if kind == "email":
        return "@" in value
    numbers = re.findall("[0-9]+", value)
    digits = "".join(numbers)
    if kind == "ip":
        return len(numbers) == 4 and all(
            int(number.lstrip("0")[:4] or 0) <= 255 for number in numbers
        )
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )
