"""Test fuzzy name matching against brute force."""

import itertools
import random

import pytest

from grantbook import open_tables
from grantbook.quality.identities import split_inventor_ids, find_one_edit_pairs
from tests.support import assert_same_rows, expected_rows, frame


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted([left, right], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_finds_all_one_edit_pairs_among_short_texts(spark):
    char_sequences = (itertools.product("aé𝑘", repeat=length) for length in range(1, 5))
    texts = sorted("".join(chars) for chars in itertools.chain(*char_sequences))
    expected = [
        pair for pair in itertools.combinations(texts, 2) if is_one_edit_apart(*pair)
    ]
    assert_same_rows(
        find_one_edit_pairs(frame(spark, zip(texts), "text STRING")), expected
    )


@pytest.mark.parametrize("length", [64, 200])
def test_finds_single_edit_at_any_position_in_long_text(spark, length):
    base = "".join(random.Random(length).choices("abcé𝑘", k=length))
    edits = [("x", 0), ("x", 1), ("", 1), ("xy", 2)]
    variants = {
        base[:i] + replacement + base[i + n :]
        for i in range(length + 1)
        for replacement, n in edits
    }
    expected = [
        sorted([base, text]) for text in variants if is_one_edit_apart(base, text)
    ]
    pairs_df = find_one_edit_pairs(frame(spark, zip(variants | {base}), "text STRING"))
    assert_same_rows(
        [pair for pair in pairs_df.collect() if base in pair.asDict().values()],
        expected,
    )


def test_finds_all_matches_for_ids_exceeding_max_combinations(spark, awkward_dir):
    result_df = split_inventor_ids(open_tables(spark, awkward_dir), max_combinations=8)
    assert_same_rows(result_df, expected_rows(awkward_dir, "split_inventor_ids"))
