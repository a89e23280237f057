"""Regex patterns and column expressions for delimited text with double-quoted fields.

A field that starts with a double quote is quoted: it may contain separators and line breaks, and
quotes inside it are escaped by doubling. Any other quote is a literal character. All quantifiers
are possessive, so matching takes linear time and constant stack space regardless of input length.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def field_pattern(separator: str) -> str:
    """Build a regex for one field. A carriage return is data unless followed by a line feed."""
    return rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!")(?:[^{re.escape(separator)}\r\n]++|\r(?!\n))*+)'


def split_fields(record: Column, separator: str) -> Column:
    """Split a well-formed record into an array of unquoted fields."""
    escaped_sep = re.escape(separator)
    pattern = lit(rf'\G("{QUOTED_CONTENT_PATTERN}"|[^{escaped_sep}]*+){escaped_sep}')
    raw_fields = regexp_extract_all(concat(record, lit(separator)), pattern, 1)
    unquoted = transform(raw_fields, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, escaped_sep))


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)
