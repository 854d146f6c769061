"""Regex- and checksum-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Matches are leftmost and non-overlapping within each kind. A match that fails validation is dropped without
trying a shorter one. Every search runs in time linear in the text length.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return all PII matches, ordered by kind (as in `KINDS`) and then by position."""
    return [
        *(Span("email", *span) for span in _find_email_spans(text)),
        *(
            Span("ip", *match.span())
            for match in _IP.finditer(text)
            if all(map(_is_ipv4_octet, match[0].split(".")))
        ),
        *(
            Span("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_card_number(_extract_digits(match[0]))
        ),
        *(
            Span("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    ]


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Match the domain first, then scan backwards for the local part; a forward search is quadratic on long words."""
    search_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        has_local_part = start < domain.start()
        if has_local_part:
            yield start, domain.end()
        search_start = domain.end() if has_local_part else domain.start()


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ipv4_octet(digits: str) -> bool:
    return len(digits.lstrip("0")) <= 3 and int(digits[-3:]) <= 255


def _is_card_number(digits: list[int]) -> bool:
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
