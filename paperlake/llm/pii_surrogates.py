"""Generate keyed surrogates that preserve an entity's type, gender, script and format."""

import hmac
import re
from dataclasses import dataclass, field
from functools import cache
from random import Random
from string import ascii_lowercase, digits
from unicodedata import normalize

from paperlake.llm import person_names
from paperlake.llm.pii_detection import (
    FAMILY_NAME,
    GIVEN_NAME,
    STREET_WORDS,
    TOKEN_PREFIX,
    iban_remainder,
    luhn_remainder,
)

# Repeated collisions mean a format has few unused values, so later attempts generate progressively longer ones.
_FORMAT_PRESERVING_ATTEMPTS = 12
_ATTEMPTS_PER_LENGTH = 4

_HEXADECIMAL = re.compile("[0-9a-f:-]+|[0-9A-F:-]+")
_KINDS_WITH_SEPARATORS = ("card", "iban", "phone", "ssn")


@dataclass(frozen=True)
class SurrogateGenerator:
    """Generates surrogates from a secret ``key``. Without the key, they reveal nothing about the original content."""

    key: bytes = field(repr=False)

    def tag(self, kind: str, value: str) -> bytes:
        """Return an opaque, HMAC-based identifier for an entity."""
        return self._digest("tag", kind, value)[:16]

    def propose(self, kind: str, value: str, attempt: int) -> str:
        """Generate an entity's candidate surrogate for ``attempt``, in the same normalized form as ``value``."""
        rng = Random(self._digest(str(attempt), kind, value))
        extra_length = max(
            (attempt - _FORMAT_PRESERVING_ATTEMPTS) // _ATTEMPTS_PER_LENGTH + 1, 0
        )
        padded = value + "0" * extra_length
        if kind == GIVEN_NAME:
            gender, name = value.split(" ")
            if attempt == 0 and name in person_names.GENDER_OF_NAME:
                return _build_name_permutation(
                    self, person_names.script_of(name), gender
                )[name]
            return person_names.generate_given_name(name, gender, rng, 2 + extra_length)
        if kind == FAMILY_NAME:
            return person_names.generate_family_name(value, rng, 2 + extra_length)
        if kind == "email":
            rest, _, tld = value.rpartition(".")
            return f"{_randomize_characters('a' * extra_length + rest, rng)}.{tld}"
        if kind == "street":
            parts = STREET_WORDS.split(
                re.sub(
                    "[0-9]+",
                    lambda house_number: house_number[0] + "0" * extra_length,
                    value,
                )
            )
            return "".join(
                part if index % 2 else _randomize_pronounceable(part, rng)
                for index, part in enumerate(parts)
            )
        if kind == "phone":
            return rng.choice(digits[2:]) + _randomize_characters(padded[1:], rng)
        if kind == "ssn":
            return f"{rng.randrange(900, 1000)}{_randomize_characters(padded[3:], rng)}"
        if kind == "card":
            payload = padded[0] + _randomize_characters(padded[1:-1], rng)
            return f"{payload}{(luhn_remainder(value) - luhn_remainder(payload + '0')) % 10}"
        if kind == "iban":
            country = value[:2]
            account = _randomize_characters(padded[4:], rng)
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"
            )
        if kind == "ipv4":
            bounds_by_length = {1: (1, 10), 2: (10, 100), 3: (100, 255)}
            octet_ranges = [
                (1, 255) if extra_length else bounds_by_length[len(octet)]
                for octet in value.split(".")
            ]
            return ".".join(str(rng.randrange(*bounds)) for bounds in octet_ranges)
        prefix = match[0] if (match := re.match(TOKEN_PREFIX, value)) else ""
        alphabet = "abcdef" if _HEXADECIMAL.fullmatch(value) else ascii_lowercase
        return prefix + _randomize_characters(
            padded.removeprefix(prefix), rng, alphabet
        )

    def _digest(self, *parts: str) -> bytes:
        return hmac.digest(self.key, "\n".join(parts).encode(), "sha256")


def format_surrogate(original: str, kind: str, value: str, surrogate: str) -> str:
    """Format a surrogate to match the original mention's separators, prefixes, case and gendered suffix."""
    if kind in _KINDS_WITH_SEPARATORS:
        chars = list(original)
        indices = [index for index, char in enumerate(original) if char.isalnum()][
            -len(value) :
        ]
        for index, char in zip(indices, surrogate):
            chars[index] = char
        return "".join(chars) + surrogate[len(value) :]
    if kind == FAMILY_NAME:
        surrogate = person_names.inflect_family_name(surrogate, original.lower())
    if original.isupper():
        return surrogate.upper()
    if kind in (GIVEN_NAME, FAMILY_NAME):
        return surrogate.title()
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(original.rjust(len(surrogate)), surrogate)
    )


@cache
def _build_name_permutation(
    generator: SurrogateGenerator, script: str, gender: str
) -> dict[str, str]:
    """Build a keyed cyclic permutation of known names, so the mapping is one-to-one and no name maps to itself."""
    cycle = sorted(
        person_names.GIVEN_NAMES[script, gender],
        key=lambda name: generator.tag(GIVEN_NAME, name),
    )
    return dict(zip(cycle, cycle[1:] + cycle[:1]))


def _randomize_characters(
    text: str, rng: Random, ascii_letters: str = ascii_lowercase
) -> str:
    """Randomize each digit and letter, preserving script, case and punctuation."""

    def randomize_char(char: str) -> str:
        if not char.isalpha():
            return rng.choice(digits) if char.isalnum() else char
        letter = rng.choice(
            ascii_letters
            if person_names.script_of(char) == "LATIN"
            else _get_alphabet(char)
        )
        return letter.upper() if char.isupper() else letter

    return "".join(map(randomize_char, text))


def _randomize_pronounceable(text: str, rng: Random) -> str:
    """Randomize lowercase text, preserving vowel positions and using digits 1-9 to avoid leading zeros."""

    def randomize_char(char: str) -> str:
        if char.isdigit():
            return rng.choice(digits[1:])
        if not char.isalpha() or not (
            script := person_names.SCRIPTS.get(person_names.script_of(char))
        ):
            return _randomize_characters(char, rng)
        return rng.choice(
            script.vowels
            if normalize("NFD", char)[0] in script.vowels
            else script.consonants
        )

    return "".join(map(randomize_char, text))


@cache
def _get_alphabet(letter: str) -> str:
    """Return the alphabet of a letter's script, falling back to nearby Unicode letters of the same script."""
    script = person_names.script_of(letter)
    if known_script := person_names.SCRIPTS.get(script):
        return known_script.consonants + known_script.vowels
    nearby_chars = map(chr, range(ord(letter) & ~0x7F, (ord(letter) | 0x7F) + 1))
    return "".join(
        char.lower()
        for char in nearby_chars
        if char.isalpha() and person_names.script_of(char) == script
    )
