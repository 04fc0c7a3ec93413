"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Sequence
from typing import NamedTuple

# The trailing group in the first two patterns is optional only so that a failed attempt still consumes its characters,
# which keeps the search linear. Matches without that group are discarded.
EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?")
IP_PATTERN = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
DIGITS = "0123456789"


class Mention(NamedTuple):
    """An entity mention: its kind, its span in code points (end exclusive) and its normalised value."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> list[Mention]:
    """Return each kind's leftmost, non-overlapping matches that pass validation, ordered by kind and then start."""
    mentions = []
    if "@" in text:
        mentions += [
            Mention("email", *match.span(), match[0].lower())
            for match in EMAIL_PATTERN.finditer(text)
            if match[1]
        ]
    if any(digit in text for digit in DIGITS):
        mentions += [
            Mention("ip", *match.span(), match[0])
            for match in IP_PATTERN.finditer(text)
            if _is_valid_ipv4(match)
        ]
        cards = (
            Mention("card", *match.span(), _extract_digits(match))
            for match in CARD_PATTERN.finditer(text)
        )
        mentions += [
            card
            for card in cards
            if 16 <= len(card.value) <= 19 and _passes_luhn(card.value)
        ]
        phones = (
            Mention("phone", *match.span(), _extract_digits(match))
            for match in PHONE_PATTERN.finditer(text)
        )
        mentions += [phone for phone in phones if 8 <= len(phone.value) <= 15]
    return mentions


def find_identifiers_after_masking(
    mentions_to_mask: Sequence[Mention], text: str
) -> list[Mention]:
    """Find identifiers that only match once others are masked, such as a card number directly after an IP address."""
    new_mentions = []
    while mentions_to_mask:
        characters = list(text)
        for mention in mentions_to_mask:
            characters[mention.start : mention.end] = "#" * (
                mention.end - mention.start
            )
        text = "".join(characters)
        mentions_to_mask = find_identifiers(text)
        new_mentions += [
            mention._replace(kind="uncovered") for mention in mentions_to_mask
        ]
    return sorted(new_mentions)


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_valid_ipv4(match: re.Match) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
    return bool(match[1]) and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
