"""Normalise texts into templates, with typed slots for numbers, names and units.

"Tom walks 3 km" and "Maria walks twelve miles" both become "NAME walks NUMBER UNIT". Case,
punctuation and whitespace are ignored. A name is a capitalised word that is not a stop word, number
or unit. Names cannot be detected in an all-uppercase or all-lowercase copy, so every text is also
processed with its names as literals. A passage that is mostly numbers and units yields too generic
a template, and is matched verbatim instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum

import numpy as np

from grantbook.llm import arrays
from grantbook.llm.characters import CodePointBatch, CharacterClass, is_in_word_set
from grantbook.llm.lexicon import NUMBER_WORDS, STOP_WORDS, UNITS


class SlotType(IntEnum):
    """The type of a token in a template."""

    LITERAL = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3


class SlotMode(IntEnum):
    """Which slot types are enabled: all, all except names, or none."""

    TEMPLATE = 0
    NAMES_SPELLED_OUT = 1
    VERBATIM = 2


# Tokens are runs of letters, runs of digits, single ideographs and single symbols such as % or $.
_NO_TOKEN, _LETTERS, _DIGITS, _SINGLE = range(4)
_TOKEN_SHAPES = np.full(len(CharacterClass), _NO_TOKEN, np.uint8)
_TOKEN_SHAPES[[CharacterClass.LOWER, CharacterClass.UPPER]] = _LETTERS
_TOKEN_SHAPES[CharacterClass.DIGIT] = _DIGITS
_TOKEN_SHAPES[[CharacterClass.IDEOGRAPH, CharacterClass.MEASURE]] = _SINGLE


@dataclass(frozen=True)
class TokenBatch:
    """Flattened tokens for a batch of texts, each with a value hash and a :class:`SlotType`."""

    values: np.ndarray
    slots: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> TokenBatch:
        """Tokenise ``texts`` and assign a slot type to each token."""
        characters = CodePointBatch(texts)
        starts, stops = _token_bounds(characters)
        hashes = characters.hashes(starts, stops)
        first_kind = characters.kinds[starts]

        is_number = (first_kind == CharacterClass.DIGIT) | is_in_word_set(
            hashes, NUMBER_WORDS
        )
        offsets = np.searchsorted(starts, characters.offsets)
        after_number = np.append(False, is_number)
        after_number[offsets] = False
        is_unit = (first_kind == CharacterClass.MEASURE) | (
            after_number[:-1] & is_in_word_set(hashes, UNITS)
        )
        is_capitalised = (first_kind == CharacterClass.UPPER) & (
            characters.kinds[stops - 1] == CharacterClass.LOWER
        )
        is_name = is_capitalised & ~is_in_word_set(hashes, STOP_WORDS)
        slots = np.select(
            [is_number, is_unit, is_name],
            [SlotType.NUMBER, SlotType.UNIT, SlotType.NAME],
        )
        return cls(hashes, slots.astype(np.int8), offsets)

    def reading(self, mode: SlotMode) -> TokenBatch:
        """Return the batch with any slot types disabled by ``mode`` converted to literals."""
        if mode is SlotMode.TEMPLATE:
            return self
        if mode is SlotMode.VERBATIM:
            return TokenBatch(self.values, np.zeros_like(self.slots), self.offsets)
        return TokenBatch(
            self.values, self.slots * (self.slots != SlotType.NAME), self.offsets
        )

    def template_hashes(self, width: int) -> np.ndarray:
        """Hash each sliding window of ``width`` tokens, replacing slot values with their types."""
        canonical = np.where(
            self.slots == SlotType.LITERAL, self.values, self.slots.astype(np.uint64)
        )
        return arrays.window_hashes(canonical, width)


def _token_bounds(characters: CodePointBatch) -> tuple[np.ndarray, np.ndarray]:
    shapes = _TOKEN_SHAPES[characters.kinds]
    # Treat a period or comma between digits as part of the number.
    digits = np.flatnonzero(shapes == _DIGITS)
    separators = digits[:-1][np.diff(digits) == 2] + 1
    shapes[separators[np.isin(characters.codes[separators], [ord("."), ord(",")])]] = (
        _DIGITS
    )

    bounds = np.flatnonzero(arrays.changes(shapes) | (shapes == _SINGLE))
    token_indices = np.flatnonzero(shapes[bounds] != _NO_TOKEN)
    return bounds[token_indices], bounds[token_indices + 1]
