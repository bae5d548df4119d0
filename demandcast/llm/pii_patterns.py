"""Regex patterns for standard PII formats, and the validation rules applied to detected values."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NUMBER_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
DIGITS_PATTERN = re.compile("[0-9]+")
LOOSE_EMAIL_PATTERN = re.compile(
    r"\w ?(?:@|[\[(]at[\])]) ?[\w-]+ ?(?:\.|[\[(]dot[\])]) ?\w", re.IGNORECASE
)


class Span(NamedTuple):
    """A PII span with code point offsets ``start`` (inclusive) and ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def luhn_sum(digits: str) -> int:
    values = [int(digit) for digit in reversed(digits)]
    return sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])


def is_plausible(kind: str, value: str) -> bool:
    """Return whether a value has the components or digits required for its kind, regardless of formatting."""
    if kind == "email":
        return bool(LOOSE_EMAIL_PATTERN.search(value))
    numbers = DIGITS_PATTERN.findall(value)
    digits = "".join(numbers)
    if kind == "ip":
        return len(numbers) == 4 and all(
            not octet[:-3].strip("0") and int(octet[-3:]) <= 255 for octet in numbers
        )
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    return 10 <= len(digits) <= 15


def _find_email_spans(text: str) -> Iterator[Span]:
    """Find email addresses by scanning backwards from the at sign, which takes linear time even on very long words."""
    cursor = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        cursor = domain.start()
        if start < cursor:
            yield Span("email", start, cursor := domain.end())


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind. Invalid matches are dropped, not shortened."""
    spans = list(_find_email_spans(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern in NUMBER_PATTERNS.items():
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_plausible(kind, match[0])
            ]
    return sort_spans(spans)
