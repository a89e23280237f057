"""Test the column functions for missing values, dates, names and tokenization."""

from datetime import date

from pyspark.sql.functions import lit

from grantbook.functions.dates import calendar_date, leading_year
from grantbook.functions.missing import MISSING_VALUE_MARKERS, null_if_missing
from grantbook.functions.text import ascii_lower, full_name, tokenize_phrase, words
from tests.support import frame


def assert_column_function(spark, column_fn, cases):
    df = frame(spark, [(text,) for text in cases], "text STRING")
    assert dict(df.select("text", column_fn("text")).collect()) == cases


def test_only_exact_missing_value_markers_become_null(spark):
    non_markers = {text: text for text in ("none", "NA ", " ", "Null", "na")}
    assert len(set(MISSING_VALUE_MARKERS)) == 19
    assert_column_function(
        spark,
        null_if_missing,
        dict.fromkeys([*MISSING_VALUE_MARKERS, None]) | non_markers,
    )


def test_missing_value_markers_support_quotes_and_backslashes(spark):
    cases = {"it's": None, "\\N": None, "N": "N", "NA": "NA"}
    assert_column_function(
        spark, lambda column: null_if_missing(column, ["it's", "\\N"]), cases
    )
    assert_column_function(
        spark, lambda column: null_if_missing(column, []), {"": "", "NA": "NA"}
    )


def test_leading_year_requires_four_ascii_digits(spark):
    invalid_inputs = [
        "201",
        " 201",
        "201 ",
        "+201",
        "-201",
        "20.5",
        "2e03",
        "２０１８",
        "",
        None,
    ]
    valid_cases = {
        "2016-13-45": 2016,
        "20181106": 2018,
        "0199-01-01": 199,
        "9999": 9999,
    }
    assert_column_function(
        spark, leading_year, dict.fromkeys(invalid_inputs) | valid_cases
    )


def test_calendar_date_requires_exact_format_and_valid_date(spark):
    invalid_inputs = [
        "2018-02-29",
        "2018-2-3",
        "2018",
        " 2018-01-01",
        "2018-01-01\n",
        "2018-01-01T",
    ]
    assert_column_function(
        spark,
        calendar_date,
        dict.fromkeys(invalid_inputs) | {"2020-02-29": date(2020, 2, 29)},
    )


def test_full_name_trimming_matches_python_strip(spark):
    padding_chars = [
        chr(code) for code in [*range(1, 0x100), *range(0x1FFF, 0x2070), 0x1680, 0x3000]
    ]
    cases = {f"{char}A  b{char}": f"{char}A  b{char}".strip() for char in padding_chars}
    assert_column_function(spark, lambda column: full_name(column, lit(None)), cases)


def test_ascii_lower_preserves_non_ascii_uppercase(spark):
    assert_column_function(
        spark,
        ascii_lower,
        {"ABC": "abc", "ÉCOLE": "École", "\u212aİ": "\u212aİ", None: None},
    )


def test_words_are_runs_of_letters_and_digits(spark):
    cases = {
        "Self-aligning ÖL_x2, 𝑘²": ["self", "aligning", "Öl", "x2", "𝑘"],
        "e\u0301a ٣": ["e", "a", "٣"],
        "!?": [],
    }
    assert_column_function(spark, words, cases | {None: []})
    assert {text: tokenize_phrase(text) for text in cases} == cases
