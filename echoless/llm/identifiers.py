"""Detect direct identifiers (PII) in text: email addresses, IPv4 addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """An identifier match covering code points ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def may_contain_identifier(text: Column) -> Column:
    """Return a prefilter that is false only for texts with no identifiers, so they can skip Python processing."""
    return text.rlike(r"[@0-9](?:(?<=@)[A-Za-z0-9-]|[ ().0-9-]{6})")


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each identifier kind, in linear time.

    IP octets must be at most 255, card numbers need 14 to 19 digits that pass the Luhn check, and phone numbers need
    a plus sign and 10 to 15 digits. Invalid matches are discarded entirely. Matches of different kinds may overlap.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans. Scanning back from each @ avoids retrying the match at every character of a long word."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        has_local_part = start < domain.start()
        search_start = domain.end() if has_local_part else domain.start()
        if has_local_part:
            yield Span("email", start, domain.end())


def _is_ip(candidate: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in candidate.split(".")
    )


def _is_card(candidate: str) -> bool:
    digits = [
        int(character) for character in reversed(candidate) if character.isdigit()
    ]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 10 <= sum(map(str.isdigit, candidate)) <= 15
