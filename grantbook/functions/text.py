"""Name formatting, case normalisation and word tokenization."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    trim,
    when,
)

# Unicode White_Space characters plus the separators U+001C to U+001F; the highest is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# A word is a maximal run of Unicode letters and decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join first and last name with a space and trim surrounding Unicode whitespace."""
    return trim(concat_ws(" ", first_name, last_name), lit(WHITE_SPACE))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # ``lower`` is several times faster than ``translate`` and equivalent on pure ASCII input.
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(*texts: Column | str) -> Column:
    """Tokenize ``texts`` into words in order, lowercasing ASCII letters and skipping nulls."""
    return regexp_extract_all(ascii_lower(concat_ws(" ", *texts)), lit(WORD_PATTERN), 0)


def tokenize_phrase(phrase: str) -> list[str]:
    """Tokenize a Python string, such as a search phrase, using the same rules as :func:`words`."""
    normalized = "".join(
        char if char.isalpha() or char.isdecimal() else " " for char in phrase
    )
    return normalized.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    ).split()
