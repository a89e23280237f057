"""Vectorised character classification and word hashing for batches of texts."""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Sequence
from enum import IntEnum

import numpy as np

from grantbook.llm.arrays import sizes_to_offsets, range_hashes, runs

# Code points below this limit are classified individually. Higher planes are ideographs or non-text.
_TABLE_SIZE = 0x20001


class CharacterClass(IntEnum):
    """Character categories. The first three are word characters."""

    LOWER = 0
    UPPER = 1
    IDEOGRAPH = 2
    DIGIT = 3
    SPACE = 4
    PUNCTUATION = 5
    MEASURE = 6
    SYMBOL = 7


def _classify_character(character: str) -> CharacterClass:
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return CharacterClass.UPPER
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return CharacterClass.IDEOGRAPH
    if category[0] in "LM":
        return CharacterClass.LOWER
    if category[0] == "N":
        return CharacterClass.DIGIT
    if character.isspace():
        return CharacterClass.SPACE
    if category == "Sc" or character in "%‰°":
        return CharacterClass.MEASURE
    return (
        CharacterClass.PUNCTUATION
        if category[0] == "P" and character not in "#&*@\\_"
        else CharacterClass.SYMBOL
    )


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the character class and case folding lookup tables, indexed by code point."""
    characters = list(map(chr, range(_TABLE_SIZE)))
    class_table = np.array(
        [_classify_character(character) for character in characters], np.uint8
    )
    return class_table, np.array(
        [ord(character.casefold()[0]) for character in characters], np.uint32
    )


class CodePointBatch:
    """Concatenated code points of a batch of texts, with a newline after each text."""

    def __init__(self, texts: Sequence[str]):
        # ß uppercases to SS, so normalise it to "ss" for case-insensitive matching.
        texts = [text.replace("ß", "ss") + "\n" for text in texts]
        class_table, casefold_table = _tables()
        self.codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self.offsets = sizes_to_offsets(
            np.array([len(text) for text in texts], np.int64)
        )
        self.kinds = class_table.take(self.codes, mode="clip")
        in_table = self.codes < _TABLE_SIZE
        self.caseless = np.where(
            in_table, casefold_table.take(self.codes, mode="clip"), self.codes
        )

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a case-insensitive hash of each character range."""
        return range_hashes(self.caseless, starts, stops)


def is_in_word_set(hashes: np.ndarray, words: frozenset[str]) -> np.ndarray:
    """Return whether each hash from :meth:`CodePointBatch.hashes` matches one of ``words``."""
    word_hashes, prefilter = _build_word_lookup(words)
    is_match = prefilter[hashes.astype(np.uint16)]
    candidates = hashes[is_match]
    is_match[is_match] = (
        word_hashes.take(np.searchsorted(word_hashes, candidates), mode="clip")
        == candidates
    )
    return is_match


@functools.cache
def _build_word_lookup(words: frozenset[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted word hashes and a boolean prefilter indexed by their low 16 bits."""
    batch = CodePointBatch(list(words))
    word_hashes = np.sort(batch.hashes(*runs(batch.kinds != CharacterClass.SPACE)))
    prefilter = np.zeros(1 << 16, bool)
    prefilter[word_hashes.astype(np.uint16)] = True
    return word_hashes, prefilter
