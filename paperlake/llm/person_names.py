"""Reference data and synthetic name generation for personal names in the Latin, Cyrillic and Greek scripts."""

import unicodedata
from random import Random
from typing import NamedTuple

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"

# Common given names that are rarely ordinary words, keyed by script and typical gender.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """aisha alice amanda anna barbara camille carmen charlotte claudia elena elizabeth emily emma
        fatima hannah helen isabel jane jennifer jessica julia karen katharina laura linda lisa lucía margaret maria
        marie mary maría monika nathalie olivia patricia priya sabine sarah sofia sophie susan ursula""".split(),
    (
        "LATIN",
        MALE,
    ): """ahmed alejandro andreas andrew antonio carlos charles daniel david edward françois george hans
        henry jacques james javier john jorge joseph josé juan jürgen klaus luis matthew michael miguel mohammed
        nicolas oliver paul pedro peter philippe pierre rajesh richard robert stefan thomas william wolfgang""".split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "алиса анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия".split(),
    (
        "CYRILLIC",
        MALE,
    ): "александр алексей андрей борис владимир дмитрий иван михаил николай павел пётр сергей".split(),
    (
        "GREEK",
        FEMALE,
    ): "αικατερίνη βασιλική γεωργία δήμητρα ειρήνη ελένη μαρία σοφία".split(),
    (
        "GREEK",
        MALE,
    ): "αλέξανδρος βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης".split(),
}
GENDER_OF_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}

# Honorifics and phrases that precede a name.
GENDER_OF_TITLE = {
    **dict.fromkeys(
        "Mrs. Mrs Ms. Ms Miss Frau Madame Mme Señora Sra. госпожа г-жа κυρία".split(),
        FEMALE,
    ),
    **dict.fromkeys(
        "Mr. Mr Herrn Herr Monsieur Señor Sr. господин г-н κύριος".split(), MALE
    ),
    **dict.fromkeys(["Dr.", "Prof.", "Mx.", "name is"], UNKNOWN),
}

# Gendered family name suffixes, mapped from the feminine to the masculine form.
_MASCULINE_ENDING = {
    "ова": "ов",
    "ева": "ев",
    "ина": "ин",
    "ская": "ский",
    "οπούλου": "όπουλος",
    "άκη": "άκης",
    "ίδου": "ίδης",
}


class Script(NamedTuple):
    """Letters and suffixes used to generate synthetic names. Endings are (masculine, feminine) pairs."""

    consonants: str
    vowels: str
    given_endings: tuple[str, str]
    family_endings: tuple[str, str]


SCRIPTS = {
    "LATIN": Script("bdfghklmnprstvw", "aeiou", ("us", "ina"), ("er", "er")),
    "CYRILLIC": Script("бвгдзклмнпрстш", "аеиоу", ("ислав", "ина"), ("ов", "ова")),
    "GREEK": Script("βγδκλμνπρστφχ", "αειο", ("ίνος", "ίνα"), ("άκης", "άκη")),
}


def script_of(text: str) -> str:
    """Return the script of the first character, taken from the first word of its Unicode name."""
    return unicodedata.name(text[0], "UNNAMED").split()[0]


def normalize_family_name(name: str) -> str:
    """Return the masculine form of a lowercase family name, so that Иванов and Иванова map to the same key."""
    for feminine, masculine in _MASCULINE_ENDING.items():
        if name.endswith(feminine):
            return name.removesuffix(feminine) + masculine
    return name


def generate_given_name(
    original: str, gender: str, rng: Random, num_syllables: int
) -> str:
    script = SCRIPTS[script_of(original)]
    is_female = rng.random() < 0.5 if gender == UNKNOWN else gender == FEMALE
    return _generate_stem(script, rng, num_syllables) + script.given_endings[is_female]


def generate_family_name(original: str, rng: Random, num_syllables: int) -> str:
    """Generate a masculine family name with the same script and number of hyphenated parts as ``original``."""
    script = SCRIPTS[script_of(original)]
    return "-".join(
        _generate_stem(script, rng, num_syllables) + script.family_endings[0]
        for _ in original.split("-")
    )


def inflect_family_name(synthetic: str, original: str) -> str:
    """Return the ``synthetic`` family name, in its feminine form if the lowercase ``original`` is feminine."""
    masculine, feminine = SCRIPTS[script_of(synthetic)].family_endings
    return (
        synthetic
        if normalize_family_name(original) == original
        else synthetic.removesuffix(masculine) + feminine
    )


def _generate_stem(script: Script, rng: Random, num_syllables: int) -> str:
    open_syllables = (
        rng.choice(script.consonants) + rng.choice(script.vowels)
        for _ in range(num_syllables)
    )
    return "".join(open_syllables) + rng.choice(script.consonants)
