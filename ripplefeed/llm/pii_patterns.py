"""Rule-based detection of PII that a regex and a validator identify unambiguously. All scans run in linear time."""

import re
from typing import NamedTuple

NOT_DIGITS = re.compile("[^0-9]+")
# Maps each digit d to the digit sum of 2 * d.
LUHN_DOUBLING_TABLE = str.maketrans("0123456789", "0246813579")


class Span(NamedTuple):
    """A labelled text span from `start` (inclusive) to `end` (exclusive), in code point offsets."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in `value`."""
    return NOT_DIGITS.sub("", value)


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    return (
        sum(map(int, digits[::-2] + digits[-2::-2].translate(LUHN_DOUBLING_TABLE))) % 10
        == 0
    )


def _is_ip(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    return 14 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


# Regex and validator for each PII kind. The email regex deliberately matches a local part with no domain, which the
# validator then rejects. Otherwise the search would restart at every letter of a long word.
PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda value: "@" in value,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost, non-overlapping matches that pass validation, ordered by start and then by kind."""
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def find_matching_kinds(value: str) -> list[str]:
    """Return the PII kinds whose regex and validator both accept the entire value."""
    return [
        kind
        for kind, (pattern, is_valid) in PATTERNS.items()
        if pattern.fullmatch(value) and is_valid(value)
    ]
