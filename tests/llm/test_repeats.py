"""Test substring deduplication (word suffix trees, byte suffix arrays) against brute force."""

import hashlib
import os.path
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantbook.llm import queries
from grantbook.llm.suffix_arrays import lcp_array, remove_repeated_bytes, suffix_array
from grantbook.llm.suffix_trees import (
    SuffixTree,
    SuffixTreeSearch,
    remove_repeated_words,
)
from grantbook.sources.scratch import TemporaryTables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    run_reference_sql,
    read_table_rows,
)
from tests.support import assert_same_rows, frame
from tests.work import recorded


def remove_repeats_brute_force(sequences, width):
    """Return the removed spans and remaining tokens for each document ID."""
    seen, result = set(), {}
    for doc_id, tokens in sorted(sequences.items()):
        spans = []
        for start in range(len(tokens) - width + 1):
            if (window := tokens[start : start + width]) not in seen:
                seen.add(window)
            elif spans and spans[-1][1] >= start:
                spans[-1] = (spans[-1][0], start + width)
            else:
                spans.append((start, start + width))
        removed_positions = {pos for start, stop in spans for pos in range(start, stop)}
        result[doc_id] = spans, [
            token for pos, token in enumerate(tokens) if pos not in removed_positions
        ]
    return result


def generate_repetitive_texts():
    """Generate duplicates, near-duplicates, texts sharing a passage, and periodic and small-alphabet texts."""
    rng = random.Random(1)
    passage = prose(0, 45)
    base_text = prose(1, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[base_text] * 12,
        base_text.replace(" ", " \t\n"),
        base_text.lower(),
    ]
    texts += [
        f"{prose(100 + n, n % 30)} {passage} {prose(200 + n, n % 7)}" for n in range(40)
    ]
    texts += [
        base_text[:pos] + " é " + base_text[pos + 9 :] for pos in range(50, 1500, 170)
    ]
    texts += [
        "ab " * 200,
        "ab cd " * 90,
        "é" * 70,
        "\x00" * 300,
        prose(2, 20),
        prose(2, 20),
    ]
    texts += [" ".join(rng.choices("aaaaab", k=rng.randrange(150))) for _ in range(30)]
    texts += [prose(3, 60_000) + " " + passage]
    rng.shuffle(texts)
    return {doc_id * 3 - 40: text for doc_id, text in enumerate(texts)}


@pytest.mark.parametrize(("width", "capacity"), [(20, 1 << 15), (20, 150), (3, 400)])
def test_remove_repeated_words_matches_brute_force(
    spark, as_on_a_cluster, width, capacity
):
    texts = generate_repetitive_texts()
    words = {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in texts.items()
    }
    result_df = remove_repeated_words(documents(spark, texts.items()), width, capacity)
    assert collect_by_doc_id(
        result_df, "removed_spans", "kept_text", "n_words", "n_removed"
    ) == {
        doc_id: (
            spans,
            b" ".join(kept_words).decode(),
            len(words[doc_id]),
            len(words[doc_id]) - len(kept_words),
        )
        for doc_id, (spans, kept_words) in remove_repeats_brute_force(
            words, width
        ).items()
    }


@pytest.mark.parametrize(
    ("width", "capacity"), [(100, 1 << 17), (100, 700), (13, 2000)]
)
def test_remove_repeated_bytes_matches_brute_force(
    spark, as_on_a_cluster, width, capacity
):
    texts = generate_repetitive_texts()
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    result_df = remove_repeated_bytes(documents(spark, texts.items()), width, capacity)
    assert collect_by_doc_id(
        result_df, "removed_spans", "kept_bytes", "n_bytes", "n_removed"
    ) == {
        doc_id: (
            spans,
            bytes(kept_bytes),
            len(encoded[doc_id]),
            len(encoded[doc_id]) - len(kept_bytes),
        )
        for doc_id, (spans, kept_bytes) in remove_repeats_brute_force(
            encoded, width
        ).items()
    }


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark, remove):
    text, shared_prefix = prose(1, 40), prose(2, 40)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (7, f"{shared_prefix} left"),
        (7, f"{shared_prefix} right"),
    ]
    result_df = remove(documents(spark, rows)).selectExpr("doc_id", "n_removed > 0")
    assert_same_rows(
        result_df, [(5, False), (5, False), (None, True), (7, False), (7, True)]
    )


def test_repeated_word_removal_query_matches_reference_sql(spark, corpus_dir):
    docs_df = queries.read_table(spark, corpus_dir, "documents")
    expected = run_reference_sql("repeated_word_removal", docs_df)
    assert_same_rows(queries.repeated_word_removal(spark, corpus_dir), expected)


def test_repeated_byte_removal_query_matches_brute_force(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    encoded = {doc_id: (text or "").encode() for doc_id, text in rows}
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(bytes(kept_bytes)).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in remove_repeats_brute_force(
            encoded, 100
        ).items()
        for n_bytes in [len(encoded[doc_id])]
    ]
    assert_same_rows(queries.repeated_byte_removal(spark, corpus_dir), expected)


@given(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=60).map(bytes), st.integers(1, 70)
)
@settings(max_examples=400, deadline=None, database=None)
def test_suffix_array_is_sorted_and_lcp_array_is_correct(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert lcp_array(data, order, depth).tolist() == expected_lcp


def test_internal_nodes_are_right_maximal_repeats():
    suffixes = ["banana", "anana$", "nana$$", "ana###", "na%%%%", "a&&&&&"]
    tree = SuffixTree.of(np.array([list(map(ord, suffix)) for suffix in suffixes]))
    nodes = zip(tree.starts, tree.sizes, tree.depths)
    prefix_counts = {
        suffixes[tree.leaves[start]][:depth]: size for start, size, depth in nodes
    }
    assert prefix_counts == {"": 6, "a": 3, "ana": 2, "na": 2}


def test_only_prefixes_over_shard_capacity_are_extended(spark):
    def pack_anchor(*byte_values):
        return int.from_bytes(bytes(byte_values).ljust(8, b"\0"))

    rare = [pack_anchor(1, 1), pack_anchor(1, 2)]
    common = [
        pack_anchor(2, 1, 1),
        pack_anchor(2, 1, 2),
        pack_anchor(2, 2, 1),
        pack_anchor(2, 2, 2),
    ]
    loads = zip([*rare, *common], [50, 50, 60, 60, 30, 30])
    with TemporaryTables(spark) as temp_tables:
        anchors_df = frame(spark, loads, "anchor long, load long")
        shards = dict(
            SuffixTreeSearch(20, 8, 100).plan(anchors_df, temp_tables).collect()
        )
    groups = [
        [anchor for anchor in [*rare, *common] if shards[anchor] == shard]
        for shard in set(shards.values())
    ]
    assert sorted(groups) == [rare, common[:1], common[1:2], common[2:]]


def test_common_phrase_in_different_contexts_shuffles_fewer_rows_than_windows(spark):
    rng = random.Random(5)
    phrase = rng.randbytes(40).hex()
    texts = [
        rng.randbytes(30).hex() + phrase + rng.randbytes(30).hex() for _ in range(400)
    ]
    with recorded(spark) as metrics:
        result_df = remove_repeated_bytes(
            documents(spark, enumerate(texts)), shard_bytes=2000
        )
        assert result_df.where("n_removed > 0").count() == 0
    n_windows = sum(len(text) - 99 for text in texts)
    assert metrics.shuffled_rows < n_windows
