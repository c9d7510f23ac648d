"""Convert a batch of texts to arrays of code points and word hashes."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wakeline.llm.arrays import (
    lengths_to_bounds,
    decode_texts,
    segment_hashes,
    iter_text_chunks,
)

SPACE, PUNCTUATION, LETTER, DIGIT, IDEOGRAPH = range(5)


def _classify_char(char: str) -> int:
    if char.isalpha():
        return IDEOGRAPH if unicodedata.east_asian_width(char) == "W" else LETTER
    if char.isdigit():
        return DIGIT
    if char.isspace():
        return SPACE
    return LETTER if unicodedata.category(char).startswith("M") else PUNCTUATION


class Characters:
    """The concatenated code points of a batch of texts, with a space appended to each text."""

    def __init__(self, texts: list[str]):
        encoded = "".join(f"{text} " for text in texts).encode("utf-32-le")
        self.codes = np.frombuffer(encoded, "<u4").astype(np.intp)
        self.bounds = lengths_to_bounds([len(text) + 1 for text in texts])
        self._counts = np.bincount(self.codes)

    def table(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Build a lookup table, indexed by code point, by applying ``func`` to each character seen."""
        values = np.zeros(len(self._counts), dtype)
        unique_codes = np.flatnonzero(self._counts)
        values[unique_codes] = [func(chr(code)) for code in unique_codes]
        return values


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as flat arrays, with ``bounds`` delimiting each text.

    A word is a run of letters, a run of digits or one East Asian character. Hashes ignore case and
    Unicode normalization form. Runs of punctuation count as words if ``punctuation`` is set, and
    are skipped otherwise.
    """

    hashes: np.ndarray
    kinds: np.ndarray
    capitalised: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, punctuation: bool = False) -> "Words":
        chunks = list(iter_text_chunks(rows)) or [rows]
        chunk_tokens = [
            _scan_tokens(decode_texts(chunk["text"]), punctuation) for chunk in chunks
        ]
        hashes, kinds, capitalised, counts = map(
            np.concatenate, zip(*chunk_tokens, strict=True)
        )
        return cls(hashes, kinds, capitalised, lengths_to_bounds(counts))


def _scan_tokens(texts: list[str], punctuation: bool) -> tuple[np.ndarray, ...]:
    chars = Characters(
        [unicodedata.normalize("NFKC", text).replace("ß", "ss") for text in texts]
    )
    kind_by_code = chars.table(_classify_char, np.uint8)
    if not punctuation:
        kind_by_code[kind_by_code == PUNCTUATION] = SPACE
    casefolded = chars.table(lambda char: ord(char.casefold()[0]), np.uint64) * (
        kind_by_code != SPACE
    )

    kinds = kind_by_code[chars.codes]
    starts = np.flatnonzero(
        (kinds != SPACE) & (kinds != np.roll(kinds, 1)) | (kinds == IDEOGRAPH)
    )
    capitalised = (
        chars.table(str.isupper, bool)[chars.codes[starts]]
        & chars.table(str.islower, bool)[chars.codes[starts + 1]]
    )
    counts = np.diff(np.searchsorted(starts, chars.bounds))
    return (
        segment_hashes(casefolded[chars.codes], starts),
        kinds[starts],
        capitalised,
        counts,
    )
