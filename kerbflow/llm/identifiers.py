"""Detect PII in a string: email addresses, IP addresses, payment card and phone numbers."""

import re

PII_TYPES = ("email", "ip", "card", "phone")

# A match can only start at the beginning of a run of its leading character class. These patterns
# consume the whole run even if the rest fails to match, keeping the search linear on long runs.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def find_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Return ``(pii_type, start, end)`` spans in code points, ordered by type and then start.

    Matches of each type are leftmost and non-overlapping. A match that fails validation is
    discarded entirely.
    """
    matches_by_type = {}
    if "@" in text:
        matches_by_type["email"] = [
            match for match in _EMAIL.finditer(text) if match[1]
        ]
    if _DIGIT.search(text):
        matches_by_type["ip"] = [
            match for match in _IP.finditer(text) if match[1] and _is_ip(match[0])
        ]
        matches_by_type["card"] = [
            match
            for match in _CARD.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ]
        matches_by_type["phone"] = [
            match for match in _PHONE.finditer(text) if _is_phone(match[0])
        ]
    return [
        (pii_type, *match.span())
        for pii_type, matches in matches_by_type.items()
        for match in matches
    ]


def entity(pii_type: str, value: str) -> str:
    """Return a canonical key shared by all formatting variants of an identifier."""
    return f"{pii_type}:{_extract_digits(value) if pii_type in ('card', 'phone') else value.lower()}"


def _extract_digits(value: str) -> str:
    return "".join(_DIGIT.findall(value))


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_card(digits: str) -> bool:
    if not 13 <= len(digits) <= 19:
        return False
    doubled_sum = sum(_LUHN_DOUBLED[int(digit)] for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0
