"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# Group 1 is set only for a complete match. The first two patterns also consume incomplete prefixes:
# no later offset within such a prefix could match, and retrying each would take quadratic time.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]+((?:\.[0-9]+){3})?"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_pattern_spans(text: str, *, checksums: bool = True) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, ordered by kind and start.

    If ``checksums`` is false, card numbers are validated by length only.
    """
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind in PII_KINDS
        if ("@" in text if kind == "email" else has_digit)
        for match in _PATTERNS[kind].finditer(text)
        if match.lastindex and _is_valid(kind, match[0], checksums)
    ]


def _is_valid(kind: str, value: str, checksums: bool) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return 13 <= len(digits) <= 19 and (not checksums or _passes_luhn(digits))


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0
