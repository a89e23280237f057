"""Column expressions for parsing years and dates from potentially malformed strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract, sequence, substring, when


def leading_year(text: Column | str) -> Column:
    """Parse the first four characters as a year, returning null unless all are ASCII digits.

    The rest of the string is ignored, so ``2016-13-45`` yields 2016.
    """
    # Four characters that parse to 1000 or more must all be digits, so most rows skip the regex.
    cast_year = substring(text, 1, 4).try_cast("int")
    regex_year = regexp_extract(text, "^[0-9]{4}", 0).try_cast("int")
    return when(cast_year >= 1000, cast_year).otherwise(regex_year)


def calendar_date(text: Column | str) -> Column:
    """Parse a strict ``YYYY-MM-DD`` string, returning null for other formats or invalid dates."""
    return regexp_extract(text, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0).try_cast("date")


def month_sequence(start: Column | str, end: Column | str) -> Column:
    """Return month starts from ``start`` to ``end`` inclusive; both must be month starts."""
    return sequence(start, end, expr("INTERVAL 1 MONTH"))
