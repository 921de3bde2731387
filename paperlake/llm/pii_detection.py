"""Detect PII and credentials in text, and normalize mentions for entity resolution."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paperlake.llm.person_names import (
    GENDER_OF_NAME,
    GENDER_OF_TITLE,
    normalize_family_name,
)

GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"
TOKEN_PREFIX = r"AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|sk_(?:live|test)_|sk-"

# Street types in English, French, Spanish and German, and the particles used in street names.
_ENGLISH_STREETS = (
    "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Square|Terrace"
)
_FRENCH_STREETS = "rue|avenue|boulevard|chemin|impasse|allée|quai"
_SPANISH_STREETS = "Calle|Avenida|Plaza|Paseo|Camino"
_GERMAN_STREETS = "straße|strasse|gasse|allee|platz|weg"
_STREET_PARTICLES = "des|del|de|du|las|los|la|le"
STREET_WORDS = re.compile(
    rf"(?i)(\b(?:{_ENGLISH_STREETS}|{_FRENCH_STREETS}|{_SPANISH_STREETS}|{_STREET_PARTICLES})\b"
    rf"|(?:{_GERMAN_STREETS})\b)"
)

_CAPITAL = "A-ZÀ-ÖØ-ÞĄĆČĐİŁŃŘŚŞŠŹŻŽΆ-ΩЀ-Я"
_NAME_PART = rf"[{_CAPITAL}](?:'[{_CAPITAL}])?[^\W\d_]{{1,40}}(?:-[{_CAPITAL}][^\W\d_]{{1,40}})?\b"


class Mention(NamedTuple):
    """A detected text span. Mentions of the same entity share ``kind`` and ``value`` regardless of formatting."""

    start: int
    end: int
    kind: str
    value: str


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _validate_secret(written: str) -> str | None:
    return written if any(map(str.isalnum, written)) else None


def _normalize_iban(written: str) -> str | None:
    iban = written.replace(" ", "")
    return iban if iban_remainder(iban) == 1 else None


def _normalize_card_number(written: str) -> str | None:
    """Return the card's digits, or None if invalid. 16-digit numbers always pass, as a mistyped one still leaks the card."""
    digits = digits_of(written)
    return (
        digits
        if len(digits) == 16 or (digits[0] in "23456" and luhn_remainder(digits) == 0)
        else None
    )


def _normalize_ip_address(written: str) -> str | None:
    try:
        address = ipaddress.ip_address(written)
    except ValueError:
        return None
    return (
        written.lower()
        if digits_of(written) and not (address.is_unspecified or written == "127.0.0.1")
        else None
    )


def _normalize_phone_number(written: str) -> str | None:
    """Return the digits without the country code and trunk prefix, or None if the length is invalid."""
    digits = digits_of(re.sub(r"^\+(?:[17]|\d{2,3}(?=\D)|\d\d)", "", written)).lstrip(
        "0"
    )
    return digits if 7 <= len(digits) <= 12 else None


class _Detector(NamedTuple):
    """A detection rule. ``hint`` is a cheap RE2 prefilter with no false negatives; ``value`` normalizes or rejects a match."""

    kind: str
    hint: str
    pattern: re.Pattern
    value: Callable[[str], str | None]


_SECRET_NAME = r"(?i:password|passwd|pwd|secret|token|(?:api|access|private)[_-]?key)"
_HOUSE_NUMBER = r"[1-9][0-9]{0,4}[a-zA-Z]?"
_STREET_NAME = rf"(?: (?:{_STREET_PARTICLES})){{0,2}}(?: {_NAME_PART}){{1,3}}"

# Earlier detectors take priority at the same start offset. If a ``value`` group exists, only that group is replaced.
_DETECTORS = [
    _Detector(
        "secret",
        rf"{_SECRET_NAME}\W{{0,8}}[:=]",
        re.compile(
            rf"""{_SECRET_NAME}[^\w:=]{{0,8}}(?:=|:(?=\s?(?:["']|[^\s\d]{{0,64}}\d)))\W{{0,8}}?"""
            r"""(?P<value>\w[^\s"',;]{4,}[\w=])"""
        ),
        _validate_secret,
    ),
    _Detector(
        "secret",
        rf"(?:{TOKEN_PREFIX})[\w-]{{16}}",
        re.compile(rf"(?a)\b(?:{TOKEN_PREFIX})[\w-]{{16,}}"),
        _validate_secret,
    ),
    _Detector(
        "email",
        "@",
        re.compile(
            r"(?<![\w.%+-])[.%+-]*+(?P<value>[\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,})"
        ),
        str.lower,
    ),
    _Detector(
        "iban",
        r"[A-Z]{2}\d\d",
        re.compile(r"(?a)\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b"),
        _normalize_iban,
    ),
    _Detector(
        "ipv4",
        r"\d\.\d+\.\d+\.\d",
        re.compile(r"(?a)(?<!\w)(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)"),
        _normalize_ip_address,
    ),
    _Detector(
        "ipv6",
        r"(?i)[0-9a-f]:[0-9a-f]{0,4}:",
        re.compile(
            r"(?ai)(?<![\w:])[\da-f]{4}(?::[\da-f]{0,4}){1,6}:[\da-f]{1,4}(?![\w:])"
        ),
        _normalize_ip_address,
    ),
    _Detector(
        "card",
        r"\d{4}[ -]?\d{4}",
        re.compile(
            r"(?a)(?<![\w+])(?<!\d\.)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?!\w)"
        ),
        _normalize_card_number,
    ),
    _Detector(
        "ssn",
        r"\d-\d\d-\d{4}",
        re.compile(r"(?a)(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"),
        digits_of,
    ),
    _Detector(
        "phone",
        r"\+\d|\d{3}[ .-]\d{4}",
        re.compile(
            r"(?a)(?<![\w+])(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
            r"|\+\d(?:[ .()-]{0,2}\d){7,13})(?!\w|\.\d)"
        ),
        _normalize_phone_number,
    ),
    _Detector(
        "street",
        rf" (?:{_ENGLISH_STREETS}|{_FRENCH_STREETS})\b|(?:{_SPANISH_STREETS}) |(?:{_GERMAN_STREETS}) \d",
        re.compile(
            rf"(?<![\w.,-])(?:{_HOUSE_NUMBER}(?: {_NAME_PART}){{1,3}} (?:{_ENGLISH_STREETS})"
            rf"|{_HOUSE_NUMBER},? (?:{_FRENCH_STREETS}){_STREET_NAME}"
            rf"|(?:{_SPANISH_STREETS}){_STREET_NAME},? {_HOUSE_NUMBER}"
            rf"|[{_CAPITAL}][^\W\d_]{{2,40}}(?:{_GERMAN_STREETS}) {_HOUSE_NUMBER})(?!\w|[.,]\d)"
        ),
        str.lower,
    ),
]

_TITLES = "|".join(map(re.escape, GENDER_OF_TITLE))
_GIVEN_NAMES = "|".join(name.capitalize() for name in GENDER_OF_NAME)
_PERSON_PREFILTER = rf"(?:{_TITLES}|{_GIVEN_NAMES}) [{_CAPITAL}]"
_PERSON = re.compile(
    rf"(?<!\w)(?=[{_CAPITAL}nгκ])(?:(?:(?P<title>{_TITLES}) ){{1,3}}|(?=(?:{_GIVEN_NAMES}) ))"
    rf"(?P<first>{_NAME_PART})(?: (?:(?P<middle>{_GIVEN_NAMES}) |[{_CAPITAL}]\. )?(?P<last>{_NAME_PART}))?"
)
_CAPITALISED = re.compile(rf"\b{_NAME_PART}")


def find_mentions(texts: pa.Array) -> list[list[Mention]]:
    """Return the non-overlapping mentions in each text, sorted by start offset."""
    mentions_by_text: list[list[Mention]] = [[] for _ in range(len(texts))]
    for kind, prefilter, pattern, normalize in _DETECTORS:
        group = "value" if pattern.groupindex else 0
        for index, text in _prefilter_texts(texts, prefilter):
            mentions_by_text[index] += [
                Mention(*match.span(group), kind, value)
                for match in pattern.finditer(text)
                if (value := normalize(match[group]))
            ]
    for index, text in _prefilter_texts(texts, _PERSON_PREFILTER):
        mentions_by_text[index] += _find_name_mentions(text)
    return [
        list(_drop_overlaps(mentions)) if mentions else mentions
        for mentions in mentions_by_text
    ]


def _prefilter_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    indices = np.flatnonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices, texts.take(indices).to_pylist())


def _find_name_mentions(text: str) -> list[Mention]:
    """Find person names that follow a title or start with a known given name and another capitalized word.

    Every capitalized occurrence of a detected name part is a mention, including standalone and uppercase ones.
    A given name's value is prefixed with its gender, taken from the name lookup with the title as a fallback.
    """
    entities: dict[str, tuple[str, str]] = {}
    for match in _PERSON.finditer(text):
        *given_names, last_name = (
            part.lower() for part in match.group("first", "middle", "last") if part
        )
        if not (given_names or match["title"]):
            continue
        if given_names or last_name not in GENDER_OF_NAME:
            entities.setdefault(
                last_name, (FAMILY_NAME, normalize_family_name(last_name))
            )
        else:
            given_names = [last_name]
        for name in given_names:
            gender = GENDER_OF_NAME.get(name) or GENDER_OF_TITLE[match["title"]]
            entities.setdefault(name, (GIVEN_NAME, f"{gender} {name}"))
    words = _CAPITALISED.finditer(text) if entities else ()
    return [
        Mention(*word.span(), *entities[word[0].lower()])
        for word in words
        if word[0].lower() in entities
    ]


def _drop_overlaps(mentions: list[Mention]) -> Iterator[Mention]:
    prev_end = 0
    for mention in sorted(mentions, key=lambda mention: mention.start):
        if mention.start >= prev_end:
            prev_end = mention.end
            yield mention
