"""Regex detection of fixed-format PII. Matches are always kept, regardless of model predictions."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "person", "address", "ssn", "iban", "secret")

# Email matching starts at the @, and IP matching starts only at the first digit of a number.
# This finds the same spans as trying every position, but runs in linear time.
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Each digit's contribution to the Luhn checksum when it is in a doubled position.
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A labelled text span with code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum of a digit string, which is 0 if the number is valid."""
    values = [int(digit) for digit in reversed(digits)]
    return (sum(values[::2]) + sum(LUHN_DOUBLED[value] for value in values[1::2])) % 10


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return re.sub(r"[^0-9]+", "", text)


def _find_emails(text: str) -> Iterator[Span]:
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = extract_digits(found)
    return 16 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _is_phone(found: str) -> bool:
    return 8 <= len(extract_digits(found)) <= 15


_VALIDATED_PATTERNS = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost, non-overlapping matches, ordered by kind and start."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in _VALIDATED_PATTERNS:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans
