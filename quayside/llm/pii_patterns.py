"""High-confidence PII detection using regex patterns and checksums."""

from __future__ import annotations

import re

from quayside.llm.tagger import Span

KINDS = ("email", "ip", "card", "phone")

# EMAIL and IP also match their prefix alone, without group 1. This consumes a long prefix in one
# step, instead of retrying a failed match from each of its characters.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Any text with a valid PII match also matches this prefilter.
PREFILTER_PATTERN = r"@|[0-9][ ().-]*[0-9]"

# Minimum structure required for each kind of PII, regardless of formatting.
REQUIRED_PATTERNS = {
    "email": r"\w\W*(@|\bat\b)\W*\w[^@]{0,99}(\.|\bdot\b)\W*\w",
    "ip": r"[0-9]([.:]+[0-9a-fA-F]+){2}",
    "card": r"([0-9]\D?){13}",
    "phone": r"([0-9]\D{0,2}){9}",
    "account": r"([0-9]\D?){9}",
    "secret": r"^(?=.*[0-9])(?=.*[A-Za-z]).{16}",
}


def is_plausible(kind: str, value: str) -> bool:
    return bool(re.search(REQUIRED_PATTERNS.get(kind, ""), value))


def pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost, non-overlapping matches of each kind, sorted by start and kind."""
    emails = (
        [match for match in EMAIL.finditer(text) if match[1]] if "@" in text else []
    )
    ips = [
        m for m in IP.finditer(text) if m[1] and all(map(_is_octet, m[0].split(".")))
    ]
    cards = [
        match for match in CARD.finditer(text) if _is_card(_extract_digits(match[0]))
    ]
    phones = [
        match
        for match in PHONE.finditer(text)
        if 10 <= len(_extract_digits(match[0])) <= 15
    ]
    matches_by_kind = zip(KINDS, (emails, ips, cards, phones))
    return sorted(
        ((*m.span(), kind) for kind, matches in matches_by_kind for m in matches),
        key=lambda s: s[0],
    )


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_octet(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def _is_card(digits: list[int]) -> bool:
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
