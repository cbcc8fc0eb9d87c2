"""Rule-based PII detection using regex patterns and validators."""

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text span from ``start`` to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits of the text."""
    return re.sub("[^0-9]", "", text)


def is_card_number(digits: str) -> bool:
    """Return whether the number has 13 to 19 digits and passes the Luhn check."""
    weighted = (int(digit) << index % 2 for index, digit in enumerate(reversed(digits)))
    return (
        13 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces. A valid IBAN gives 1."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_octet(part: str) -> bool:
    return len(part := part.lstrip("0") or "0") <= 3 and int(part) <= 255


# The regex (captured as group 1) and validator for each kind. A match that fails at the start of a character run
# fails throughout it, so the second alternative consumes the run to avoid quadratic time on very long words.
_PATTERNS = {
    "email": (
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    "ip": (
        re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
        lambda match: all(map(_is_octet, match.split("."))),
    ),
    "card": (
        re.compile(r"([0-9](?:[ -]?[0-9])+)"),
        lambda match: is_card_number(extract_digits(match)),
    ),
    "phone": (
        re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}

BASE_KINDS = tuple(_PATTERNS)

# A much cheaper prefilter with no false negatives: any text with a valid match above also matches this.
PREFILTER_PATTERN = r"@|[0-9]\.[0-9]+\.[0-9]|[0-9](?:[ -]?[0-9]){12}|\+[0-9]"


def base_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches for each kind, dropping those that fail validation."""
    for kind, (pattern, is_valid) in _PATTERNS.items():
        if kind != "email" or "@" in text:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if match[1] and is_valid(match[1])
            )
