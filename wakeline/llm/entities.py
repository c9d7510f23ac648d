"""Detect PII in a single text and generate format-preserving surrogates for it.

An entity is identified by its kind and value. Values are normalized for formatting and case, so
different representations of a phone number or name resolve to the same entity.
"""

import hmac
import ipaddress
import random
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from wakeline.llm.names import (
    FAMILY,
    FEMALE,
    GIVEN,
    GIVEN_NAMES,
    MALE,
    TITLES,
    detect_script,
)

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@(?:[\w-]++\.)+[^\W\d_]{2,}",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2}(?: ?[0-9]{4}){1,5}(?: ?[0-9]{1,3})?\b",
    "card": r"\b(?<![0-9]\.)(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3}"
    r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})\b",
    "ssn": r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
    "ipv4": rf"\b(?<![0-9]\.)(?:{_OCTET}\.){{3}}{_OCTET}\b(?!\.[0-9])",
    "ipv6": r"\b(?<!:)[23Ff][0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){1,7}\b",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}\b"
    r"|(?<!\w)\+[0-9](?:[ -]?[0-9]){8,14}\b",
}
_STRUCTURED_PATTERN = re.compile(
    "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _PATTERNS.items())
)
_WORD_PATTERN = re.compile(r"[^\W\d_]{2,}(?:-[^\W\d_]{2,})*")
_NAME_KINDS = (FEMALE, MALE, GIVEN, FAMILY)
_NAME_PREFIXES = [*TITLES, *map(str.title, GIVEN_NAMES), *map(str.upper, GIVEN_NAMES)]

# Prefilters for Arrow's much faster regex engine. A text with no match has no entity of that type.
STRUCTURED_PREFILTER = "[0-9@]|::"
NAME_PREFILTER = rf"(?:{'|'.join(_NAME_PREFIXES)})\.? "

_NATIONAL_DIGITS = 10
_MAX_NAME_LIST_ATTEMPTS = 2
_MAX_SAME_FORMAT_ATTEMPTS = 8


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    value: str


def structured_mentions(text: str) -> Iterator[Mention]:
    """Yield structured PII mentions. Check digits are ignored: a mistyped number is still PII."""
    for match in _STRUCTURED_PATTERN.finditer(text):
        kind, raw_value = match.lastgroup, match[0]
        if kind == "ipv6":
            try:
                value = str(ipaddress.IPv6Address(raw_value))
            except ValueError:
                continue
        elif kind in ("email", "ipv4"):
            value = raw_value.lower()
        else:
            value = "".join(filter(str.isalnum, raw_value))
            value = value[-_NATIONAL_DIGITS:] if kind == "phone" else value
        yield Mention(*match.span(), kind, value)


def name_mentions(text: str) -> Iterator[Mention]:
    """Yield each part of a full or titled name, and every other capitalized use of that part."""
    words = [match for match in _WORD_PATTERN.finditer(text) if match[0][0].isupper()]
    phrases: list[list[str]] = []
    for prev_word, word in zip([None, *words], words, strict=False):
        separator = text[prev_word.end() : word.start()] if prev_word else None
        if separator == " " or separator == ". " and prev_word[0] in TITLES:
            phrases[-1].append(word[0])
        else:
            phrases.append([word[0]])
    kind_by_name = {
        name: kind
        for phrase in reversed(phrases)
        for name, kind in _parse_name_parts(phrase)
    }
    for word in words:
        if kind := kind_by_name.get(word[0].lower()):
            yield Mention(*word.span(), kind, word[0].lower())


def _parse_name_parts(words: list[str]) -> Iterator[tuple[str, str]]:
    """Yield ``(name, kind)`` for up to three words after a title or starting at a given name.

    The last word is treated as the family name unless it is a known given name.
    """
    for i, word in enumerate(words[:-1]):
        if word in TITLES and words[i + 1] not in TITLES or word.lower() in GIVEN_NAMES:
            start = i + (word in TITLES)
            *given_names, last_name = (
                part.lower() for part in words[start : start + 3]
            )
            gender = TITLES.get(word) or GIVEN_NAMES[word.lower()]
            yield from ((name, GIVEN_NAMES.get(name, gender)) for name in given_names)
            yield last_name, GIVEN_NAMES.get(last_name, FAMILY)


def generate_surrogate(secret: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate of the same kind and format that is unpredictable without ``secret``.

    A small value space can be exhausted, so later attempts produce values longer than the original.
    """
    rng = random.Random(
        hmac.digest(secret, f"{kind}\0{value}\0{attempt}".encode(), "sha256")
    )
    if kind in _NAME_KINDS:
        return _generate_name(value, kind, attempt, rng)
    value = value[:1] + "0" * max(0, attempt - _MAX_SAME_FORMAT_ATTEMPTS) + value[1:]
    if kind == "email":
        prefix, _, tld = value.rpartition(".")
        return f"{_randomize_preserving_format(prefix, rng)}.{tld}"
    if kind == "ipv4":
        octet_ranges = (
            {1: (1, 9), 2: (10, 99), 3: (100, 223)}
            if attempt < _MAX_SAME_FORMAT_ATTEMPTS
            else {}
        )
        octets = (
            rng.randint(*octet_ranges.get(len(part), (1, 254)))
            for part in value.split(".")
        )
        return ".".join(map(str, octets))
    if kind == "ipv6":
        return str(ipaddress.IPv6Address("2001:db8::") + rng.getrandbits(96))
    if kind == "card":
        return _append_luhn_digit(
            value[0] + _randomize_preserving_format(value[1:-1], rng)
        )
    if kind == "iban":
        account = _randomize_preserving_format(value[4:], rng).upper()
        digits = "".join(str(int(char, 36)) for char in f"{account}{value[:2]}00")
        return f"{value[:2]}{98 - int(digits) % 97:02}{account}"
    return rng.choice("234578") + _randomize_preserving_format(value[1:], rng)


def _randomize_preserving_format(value: str, rng: random.Random) -> str:
    def randomize_char(char: str) -> str:
        if not char.isalpha():
            return rng.choice(string.digits) if char.isdigit() else char
        script = detect_script(char)
        return rng.choice(script.vowels + script.consonants)

    return "".join(map(randomize_char, value))


def _append_luhn_digit(digits: str) -> str:
    weighted_digits = (
        int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits))
    )
    return digits + str(
        -sum(number // 10 + number % 10 for number in weighted_digits) % 10
    )


def _generate_name(name: str, kind: str, attempt: int, rng: random.Random) -> str:
    script = detect_script(name)
    if attempt < _MAX_NAME_LIST_ATTEMPTS and kind in script.names:
        return rng.choice(script.names[kind].split())
    suffix = script.endings[kind]
    if kind == FAMILY:
        suffix = script.gendered_endings.get(name[-1], suffix)
    letter_pools = (script.consonants, script.vowels) * (2 + attempt // 3)
    return "".join(map(rng.choice, letter_pools)) + suffix


def match_original_format(original: str, kind: str, surrogate: str) -> str:
    """Apply the original text's case and formatting to the surrogate."""
    if kind in (*_NAME_KINDS, "email", "ipv4", "ipv6"):
        if original.isupper():
            return surrogate.upper()
        return surrogate.capitalize() if original[0].isupper() else surrogate
    # Fill from the right to preserve a phone number's country code.
    remaining = list(surrogate)
    chars = [
        remaining.pop() if char.isalnum() and remaining else char
        for char in reversed(original)
    ]
    return "".join(remaining + chars[::-1])
