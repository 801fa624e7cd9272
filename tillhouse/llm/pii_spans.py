"""PII span matching: strict patterns, high-recall candidate generators, and feature extraction for the candidates.

Every pattern runs in linear time, even on long runs of letters or digits. Offsets are in code points.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_STRICT_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGITS = re.compile(r"[0-9]+")


def find_strict_spans(text: str) -> list[Span]:
    """Find addresses and numbers in standard formats, keeping the leftmost matches of each kind that are well formed."""
    spans, prev_end = [], 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        search_start = max(prev_end, text.rfind("@", prev_end, domain.start()))
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            spans.append(Span("email", start, prev_end := domain.end()))
    for kind, pattern in _STRICT_NUMBER_PATTERNS.items():
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_well_formed(kind, match[0])
        ]
    return spans


def is_well_formed(kind: str, value: str) -> bool:
    """Return whether a value passes the length, range, checksum or prefix validation for its kind."""
    groups = _DIGITS.findall(value)
    digits = "".join(groups)
    match kind:
        case "ip" if ":" in value:
            try:
                return bool(ipaddress.IPv6Address(value))
            except ValueError:
                return False
        case "ip":
            return all(int(group.lstrip("0")[:4] or 0) <= 255 for group in groups)
        case "card":
            return 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
        case "phone":
            return 9 <= len(digits) <= 15
        case "national_id":
            return list(map(len, groups)) == [3, 2, 4] and all(map(int, groups))
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "secret":
            return value.startswith(KEY_PREFIXES)
    return re.split(r"[ .\])}]", value)[-1].lower() in EMAIL_TLDS


def luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


# API key prefixes of some well-known services, and common top-level domains.
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "sk-", "sk_live_", "xoxb-")
EMAIL_TLDS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk")

# Context keywords that precede each PII kind, and words that precede or follow a non-PII number.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "host", "server", "client", "address"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social", "taxpayer", "passport"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "apikey",
        "bearer",
        "passwort",
        "contraseña",
    ),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "build",
    "commit",
    "checksum",
    "serial",
    "total",
    "page",
    "id",
)
UNITS = ("usd", "eur", "km", "kg", "bytes", "people", "units", "views")

_NUMBER_SEQUENCE = re.compile(r"[+(0-9][0-9+()./-]*+(?: [+(0-9][0-9+()./-]*+)*+")
_NUMBER = re.compile(r"[+(]{0,2}[0-9](?:[0-9()./-]*[0-9])?")
_DOTTED_QUAD = re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}")
_MAX_GROUPS = 6
_DIGIT_COUNTS = {
    "card": range(12, 20),
    "phone": range(7, 16),
    "national_id": range(9, 10),
}


def _find_number_candidates(text: str) -> Iterator[Span]:
    """Yield each short sequence of adjacent numbers as a candidate for every kind with a matching digit count."""
    for sequence in _NUMBER_SEQUENCE.finditer(text):
        numbers = list(_NUMBER.finditer(text, *sequence.span()))
        digit_counts = [sum(map(str.isdigit, number[0])) for number in numbers]
        for first, number in enumerate(numbers):
            if _DOTTED_QUAD.fullmatch(number[0]):
                yield Span("ip", *number.span())
            for last in range(first, min(first + _MAX_GROUPS, len(numbers))):
                num_digits = sum(digit_counts[first : last + 1])
                kinds = (
                    kind
                    for kind, valid_counts in _DIGIT_COUNTS.items()
                    if num_digits in valid_counts
                )
                yield from (
                    Span(kind, number.start(), numbers[last].end()) for kind in kinds
                )


def _make_regex_generator(kind: str, pattern: str) -> Callable[[str], Iterator[Span]]:
    """Build a candidate generator that yields the span of the first capture group of each match."""
    compiled = re.compile(pattern)
    return lambda text: (
        Span(kind, *match.span(1)) for match in compiled.finditer(text)
    )


_AT = r"(?: ?[\[({](?i:at)[\])}] ?| (?:at|AT|@) |@)"
_DOT = r"(?: ?[\[({](?i:dot|\.)[\])}] ?| (?:dot|DOT) |\.)"
_EMAIL_LOCAL_PART = rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+(?:{_DOT}\w{{1,32}}+)?"
_HOST = rf"(?:[\w-]{{1,63}}+{_DOT}){{1,4}}[A-Za-z]{{2,}}+"

# Each generator is keyed by a cheap RE2 prefilter that a text must match for the generator to find any candidates.
CANDIDATE_GENERATORS = {
    r"[0-9]": _find_number_candidates,
    rf"{_AT}[^ .]+{_DOT}[A-Za-z]": _make_regex_generator(
        "email", f"({_EMAIL_LOCAL_PART}{_AT}{_HOST})"
    ),
    r":[0-9A-Fa-f]*:": _make_regex_generator(
        "ip", r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+)\b"
    ),
    r"[A-Z]{2}[0-9]{2}": _make_regex_generator(
        "iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
    ),
    r"[=:]": _make_regex_generator("secret", r"""[=:] ?["']?([^\s"']{5,}[^\s"'.,;])"""),
    r"[0-9]|[A-Z]{2}": _make_regex_generator(
        "secret",
        r"(?a)(?<![\w+/-])(?=[\w+/-]{16})([\w+/-]*?(?:[0-9]|[A-Z]{2})[\w+/-]*+)",
    ),
}

# Prefilter: only texts that match this pattern can contain a strict span.
STRICT_TRIGGER = r"[0-9@]"

_CONTEXT_CHARS = 32
_LETTERS = re.compile(r"[^\W\d_]+")
_DATE = re.compile(
    r"(?:19|20)\d\d([-./])[01]\d\1[0-3]\d|[0-3]\d([-./])[0-3]\d\2(?:19|20)\d\d"
)
_TRAILING_DIGITS = re.compile(r"([0-9]+)[ ()./-]{0,2}\Z")
_LEADING_DIGITS = re.compile(r"[ ()./-]{0,2}([0-9]+)")


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return the feature vector for a candidate span, covering its kind, format and surrounding context."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    group_lengths = list(map(len, _DIGITS.findall(value))) or [0]
    words_before = _LETTERS.findall(before.lower())[-3:]
    words_after = _LETTERS.findall(after.lower())[:1]
    adjacent_digits = _TRAILING_DIGITS.search(before), _LEADING_DIGITS.match(after)
    return [
        *(span.kind == kind for kind in KINDS),
        is_well_formed(span.kind, value),
        len(value),
        len(set(value)),
        sum(group_lengths),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        sum(map(str.isupper, value)),
        sum(map(str.islower, value)),
        *map(value.count, " .-:/@["),
        value.count("(") - value.count(")"),
        "+(0".find(value[0]),
        bool(_DATE.search(value)),
        any(word in CONTEXT_KEYWORDS[span.kind] for word in words_before),
        any(word in NON_PII_KEYWORDS for word in words_before),
        any(word in UNITS for word in words_after),
        before[-1:].isalpha() or after[:1].isalpha(),
        before.rstrip(" \"'").endswith(("=", ":")),
        *(len(match[1]) if match else 0 for match in adjacent_digits),
    ]
