"""Linear-time regex matching of standard PII formats."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# An email is a run of these characters followed by the domain pattern. Searching from the "@" avoids
# retrying the match at every character of a long word. The lookbehind in _IP_RE does the same.
_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_RE = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A labelled text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return _NON_DIGIT_RE.sub("", text)


def is_card_number(digits: str) -> bool:
    """Return whether ``digits`` is 13 to 19 digits long and passes the Luhn check."""
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return (len(significant), significant) <= (3, "255")


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind that pass its validation."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_RE, lambda match: all(map(is_octet, match.split(".")))),
        ("card", _CARD_RE, lambda match: is_card_number(extract_digits(match))),
        ("phone", _PHONE_RE, lambda match: 9 <= len(extract_digits(match)) <= 15),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    min_start = 0
    for domain in _DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()
