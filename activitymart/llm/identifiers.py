"""PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# When a pattern starts with a repeated character class, the rest is an optional group. A run with
# no valid suffix is then consumed once instead of being retried from each of its characters.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9][0-9]*(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _digits(match: re.Match) -> str:
    return re.sub(r"[^0-9]", "", match[0])


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return bool(match[1]) and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = _digits(match)
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        16 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, ordered by kind and start.

    IP address octets must be at most 255, a card needs 16 to 19 digits that pass the Luhn check,
    and a phone number needs a plus sign and 8 to 15 digits. Spans of different kinds may overlap.
    """
    by_kind = (
        (match for match in _EMAIL.finditer(text) if match[1]) if "@" in text else (),
        filter(_is_ip, _IP.finditer(text)),
        filter(_is_card, _CARD.finditer(text)),
        (match for match in _PHONE.finditer(text) if 8 <= len(_digits(match)) <= 15),
    )
    return [
        Span(kind, *match.span())
        for kind, matches in zip(KINDS, by_kind)
        for match in matches
    ]


def find_adjoining(text: str, spans: list[Span]) -> list[Span]:
    """Return identifiers that only match after ``spans`` are masked, with kind ``adjoining``.

    For example, a card number followed by a space and an IP address is initially read as a single
    digit run that fails validation.
    """
    characters = list(text) if spans else []
    adjoining = []
    while spans:
        for span in spans:
            characters[span.start : span.end] = "\0" * (span.end - span.start)
        spans = find_identifiers("".join(characters))
        adjoining += (span._replace(kind="adjoining") for span in spans)
    return sorted(adjoining)
