"""Regex patterns and validators for PII, with helpers for obfuscation and redaction."""

import random
import re
import string
from collections.abc import Iterable

import regex

KINDS = ("email", "ip", "card", "phone")

# (start, index into KINDS, end). This field order makes spans sort in output order.
Span = tuple[int, int, int]

# (*SKIP) does not affect the matches. It avoids rescanning a long run from every character.
_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_NUMBER = re.compile("[0-9]+")
_OBFUSCATED_EMAIL = re.compile(
    r"\w(?: ?@ ?| at | ?[\[(]at[\])] ?)[\w-]+(?:\.| ?\W?dot\W ?|\[\.\])\w"
)

# Separator variants used in obfuscated addresses and regional number formats.
_AT_SIGNS = (" [at] ", "[at]", " (at) ", "(at)", " at ", " @ ")
_DOTS = (".", " dot ", " [dot] ", "[dot]", "(dot)", "[.]")
_DIGIT_SEPARATORS = (" ", "-", ".")
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "es", "fr")


def find_pattern_spans(text: str) -> list[Span]:
    """Return sorted spans for each kind's leftmost non-overlapping matches that pass validation."""
    return sorted(
        (match.start(), KINDS.index(kind), match.end())
        for kind, pattern in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if kind == "email" or is_plausible(kind, match[0])
    )


def is_plausible(kind: str, value: str) -> bool:
    """Return whether a value is structurally valid for its kind, allowing separator variants."""
    if kind == "email":
        return _OBFUSCATED_EMAIL.search(value.lower()) is not None
    if any(map(str.isalpha, value.replace("dot", "") if kind == "ip" else value)):
        return False
    numbers = _NUMBER.findall(value)
    digits = "".join(numbers)
    if kind == "ip":
        return len(numbers) == 4 and all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in numbers
        )
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 10 <= len(digits) <= 15


def passes_luhn(digits: str) -> bool:
    """Return whether a digit string has a valid Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def obfuscate(kind: str, value: str, rng: random.Random) -> str:
    """Return a value of the same PII kind in a format that the patterns do not match.

    Half of the email addresses get a random local part and domain, so the tagger does not overfit
    to those in the corpus.
    """
    if kind == "email":
        local_part, domain = value.split("@")
        if rng.random() < 0.5:
            local_part = rng.choice("._").join(_random_words(rng))
            domain = ".".join([*_random_words(rng), rng.choice(_TOP_LEVEL_DOMAINS)])
        return (
            local_part + rng.choice(_AT_SIGNS) + domain.replace(".", rng.choice(_DOTS))
        )
    if kind == "ip":
        return value.replace(".", rng.choice(_DOTS[1:]))
    digits = "".join(_NUMBER.findall(value))
    if kind == "card":
        groups = (digits[start : start + 4] for start in range(0, len(digits), 4))
        return rng.choice((".", " - ", "  ")).join(groups)
    area = digits[-10:-7]
    exchange = digits[-7:-4]
    line = digits[-4:]
    local_formats = [
        separator.join((area, exchange, line)) for separator in _DIGIT_SEPARATORS
    ]
    return rng.choice([f"({area}) {exchange}-{line}", *local_formats])


def _random_words(rng: random.Random) -> list[str]:
    lengths = rng.choices(range(3, 9), k=rng.randint(1, 2))
    return [
        "".join(rng.choices(string.ascii_lowercase + "aeio" * 3, k=length))
        for length in lengths
    ]


def redacted(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with its kind's placeholder, merging overlapping spans into one."""
    parts, cursor = [], 0
    for start, kind, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{KINDS[kind].upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
