"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers.

Each pattern is matched left to right, and matches that fail validation are dropped without a retry.
The patterns run in linear time on any input, including long character runs. They are only applied
around at signs and digits, which ``str.find`` locates much faster.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# Consume the whole local part even if no domain follows, since no later start in it could match.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
# Putting the digit before the lookbehind lets the regex engine skip from digit to digit.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")


class Span(NamedTuple):
    """A labelled range of code points, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return all valid matches, ordered by kind (as in ``PATTERN_KINDS``) and start offset."""
    spans = []
    for bounds in _find_email_candidates(text):
        spans += [
            Span("email", *match.span())
            for match in _EMAIL_PATTERN.finditer(text, *bounds)
            if match[1]
        ]
    if digit_range := _find_digit_range(text):
        rules = (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        )
        for kind, pattern, is_valid in rules:
            matches = pattern.finditer(text, *digit_range)
            spans += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return spans


def _find_email_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each space-delimited token that contains ``@``."""
    end = 0
    while (at_pos := text.find("@", end)) >= 0:
        space_pos = text.find(" ", at_pos)
        end = space_pos if space_pos >= 0 else len(text)
        yield text.rfind(" ", 0, at_pos) + 1, end


def _find_digit_range(text: str) -> tuple[int, int] | None:
    """Return the range covering all digits, starting one character early to allow for a ``+``."""
    digits = [digit for digit in string.digits if digit in text]
    if not digits:
        return None
    return max(min(map(text.find, digits)) - 1, 0), max(map(text.rfind, digits)) + 1


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(text))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_DIGIT_PATTERN.findall(text)) <= 15
