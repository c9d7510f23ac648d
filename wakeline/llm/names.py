"""Common personal names by script and gender, and the letters used to generate synthetic names."""

import unicodedata
from dataclasses import dataclass

FEMALE = "female_name"
MALE = "male_name"
GIVEN = "given_name"
FAMILY = "family_name"


@dataclass(frozen=True)
class Script:
    """Whitespace-separated ``names`` and synthetic name suffixes (``endings``), keyed by kind.

    For gendered family names, ``gendered_endings`` maps the last letter of the original name to the
    suffix of its surrogate.
    """

    names: dict[str, str]
    consonants: str
    vowels: str
    endings: dict[str, str]
    gendered_endings: dict[str, str]


SCRIPTS = {
    "LATIN": Script(
        names={
            FEMALE: """
                aisha alice amanda amelia anna barbara camille carmen charlotte chloe claire
                elizabeth emily emma fatima giulia hannah ingrid isabella jane jennifer jessica
                julia karen katharina laura linda lisa lucia margaret maria marie mary michelle
                nancy olivia patricia priya rachel rebecca sarah sofia sophie susan ursula yuki
            """,
            MALE: """
                ahmed alejandro andrew antonio bob brian carlos charles christopher daniel david
                diego edward françois friedrich george giovanni hiroshi jacques james javier john
                joseph juan jürgen kevin klaus luis matthew michael miguel mohammed pablo paul
                peter pierre rahul richard robert stefan steven thomas william wolfgang
            """,
            FAMILY: """
                anderson becker bernard brown clark davis dubois fernandez fischer garcia gonzalez
                hoffmann jackson johnson jones kowalski lopez martin martinez miller moreau nguyen
                novak patel rodriguez rossi sanchez schmidt silva smith taylor wagner walker wilson
            """,
        },
        consonants="bdfgklmnprstvz",
        vowels="aeiou",
        endings={FEMALE: "na", MALE: "ro", GIVEN: "ley", FAMILY: "son"},
        gendered_endings={},
    ),
    "CYRILLIC": Script(
        names={
            FEMALE: "анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна",
            MALE: "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
        },
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        endings={FEMALE: "на", MALE: "мир", GIVEN: "ша", FAMILY: "нов"},
        gendered_endings={"а": "нова", "я": "нская"},
    ),
    "GREEK": Script(
        names={
            FEMALE: "αικατερίνη βασιλική δήμητρα ειρήνη ελένη μαρία σοφία",
            MALE: "γεώργιος γιάννης δημήτρης κώστας νίκος παναγιώτης χρήστος",
        },
        consonants="βγδκλμνπρτφχ",
        vowels="αειο",
        endings={FEMALE: "νία", MALE: "ρος", GIVEN: "λη", FAMILY: "πούλου"},
        gendered_endings={"ς": "πουλος"},
    ),
}

# Maps each honorific to the kind of given name that follows it.
TITLES = {
    **dict.fromkeys("Mr Sir Herr Monsieur Señor Sr Господин Κύριος".split(), MALE),
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа Κυρία".split(), FEMALE
    ),
    **dict.fromkeys("Dr Prof Mx".split(), GIVEN),
}

GIVEN_NAMES = {
    name: kind
    for script in SCRIPTS.values()
    for kind in (FEMALE, MALE)
    for name in script.names[kind].split()
}


def detect_script(text: str) -> Script:
    """Return the script of the first character, falling back to Latin if it is unsupported."""
    return SCRIPTS.get(
        unicodedata.name(text[0], "").partition(" ")[0], SCRIPTS["LATIN"]
    )
