"""Convert texts to templates in which numbers, names and units are typed slots."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wakeline.llm.arrays import lengths_to_bounds, mix64, segment_hashes, window_hashes
from wakeline.llm.words import DIGIT, Words

LITERAL, NUMBER, PRONOUN, UNIT, NAME = range(5)

# English words treated as slots, matched case-insensitively.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
"""
_PRONOUNS = "he she him his her hers himself herself"

# Units are slots only after a number. Unit nouns also match with a plural "s".
_UNIT_SYMBOLS = (
    "mm cm m km ft yd mi mg g kg lb lbs oz ml l s sec min h hr mph kph usd eur gbp"
)
_UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile gram
    kilogram pound ounce ton tonne liter litre milliliter millilitre gallon pint cup second minute
    hour day week month year dollar cent euro rupee degree watt volt acre hectare
"""
_IRREGULAR_UNITS = "inch inches foot feet percent yen"

# Common sentence-initial words, which are not treated as names when capitalised.
_SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can did do does each every find for from
    given how if in is it of on that the then there these they this to we what when where which
    who why with you
"""

_SENTENCE_STARTER = NAME + 1
_PLACEHOLDERS = mix64(np.arange(NAME + 1, dtype=np.uint64))
_PREFILTER_BITS = 16


class Lexicon:
    """A lookup table from word hash to slot type."""

    def __init__(self):
        plurals = " ".join(f"{noun}s" for noun in _UNIT_NOUNS.split())
        words_by_type = {
            NUMBER: _NUMBER_WORDS,
            PRONOUN: _PRONOUNS,
            UNIT: f"{_UNIT_SYMBOLS} {_UNIT_NOUNS} {plurals} {_IRREGULAR_UNITS}",
            _SENTENCE_STARTER: _SENTENCE_STARTERS,
        }
        words = Words.of(pa.table({"text": list(words_by_type.values())}))
        order = np.argsort(words.hashes)
        self._hashes = words.hashes[order]
        self._types = np.repeat(list(words_by_type), np.diff(words.bounds))[order]
        self._screen = np.zeros(1 << _PREFILTER_BITS, bool)
        self._screen[self._hashes >> 64 - _PREFILTER_BITS] = True

    def types_of(self, hashes: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(
            self._screen[(hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
        )
        indices = np.searchsorted(self._hashes, hashes[candidates]) % len(self._hashes)
        types = np.zeros(len(hashes), np.uint8)
        types[candidates] = np.where(
            self._hashes[indices] == hashes[candidates], self._types[indices], LITERAL
        )
        return types


@dataclass(frozen=True)
class Template:
    """A batch of tokenized texts, with each token's type and the hash of its source words.

    Adjacent slots of the same type merge into one token, such as ``1,250.5`` or ``Mary Ann``.
    """

    reading: int
    types: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def readings(cls, rows: pa.RecordBatch, lexicon: Lexicon) -> list["Template"]:
        """Return two template variants: one with capitalised words as name slots, and one without.

        The second variant matches duplicates with altered case, where names cannot be detected.
        """
        words = Words.of(rows)
        is_text_start = np.zeros(len(words.hashes) + 1, bool)
        is_text_start[words.bounds] = True
        is_text_start = is_text_start[:-1]

        word_types = lexicon.types_of(words.hashes)
        word_types[words.kinds == DIGIT] = NUMBER
        word_types[
            (word_types == UNIT) & ((np.roll(word_types, 1) != NUMBER) | is_text_start)
        ] = LITERAL
        without_names = np.where(word_types == _SENTENCE_STARTER, LITERAL, word_types)
        with_names = np.where(
            words.capitalised & (word_types == LITERAL), NAME, without_names
        )

        templates = []
        for variant, types in enumerate((with_names, without_names)):
            starts = np.flatnonzero(
                (types == LITERAL) | (types != np.roll(types, 1)) | is_text_start
            )
            values = segment_hashes(words.hashes, starts)
            bounds = starts.searchsorted(words.bounds)
            templates.append(cls(variant, types[starts], values, bounds))
        return templates

    def window_keys(self, width: int) -> np.ndarray:
        """Hash the window starting at each token, replacing slots with placeholders."""
        tokens = np.where(self.types == LITERAL, self.values, _PLACEHOLDERS[self.types])
        return (window_hashes(tokens, width) + np.uint64(self.reading)).view(np.int64)

    def usable(self, starts: np.ndarray, width: int, min_literals: int) -> np.ndarray:
        """Filter ``starts`` to windows within a single text with at least ``min_literals`` literals."""
        cumulative_literals = lengths_to_bounds(self.types == LITERAL)
        in_bounds = starts + width <= self.bounds[self.owners(starts) + 1]
        return starts[
            in_bounds
            & (
                cumulative_literals[starts + width] - cumulative_literals[starts]
                >= min_literals
            )
        ]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1
