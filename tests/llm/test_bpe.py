"""Tests for the backtracking BPE encoder, using tiktoken as the reference."""

import hashlib
import random
import struct

import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from grantbook.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    read_table_rows,
)
from tests.support import assert_same_rows, frame


def test_report_matches_reference_encoder(spark, corpus_dir, merging_encoder):
    expected = []
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = merging_encoder.encode_ordinary(text or "")
        payloads = (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.token_round_trip(spark, corpus_dir), expected)


def test_edge_case_texts_round_trip(spark, vocabulary, merging_encoder):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> it's  \n\n 1234567",
        prose(1, 50_000),
        " " * 999 + "a",
    ]
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, enumerate(texts)), vocabulary), vocabulary
    )
    assert collect_by_doc_id(decoded_df, "token_ids", "decoded") == {
        doc_id: (merging_encoder.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    }


def test_character_classes_match_reference_for_all_code_points():
    tokens = tuple(bytes([byte]) for byte in range(256))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    texts = [
        characters[start : start + 4096] for start in range(0, len(characters), 4096)
    ]
    # Both encoders skip characters that their pattern does not match.
    for pattern in (r"\p{L}", r"\p{N}", r"\s"):
        reference = tiktoken.Encoding(
            "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        encoded = bpe.Encoder(bpe.Vocabulary(tokens, pattern)).encode(texts)
        assert encoded.to_pylist() == list(map(reference.encode_ordinary, texts))


@example("\ua7ce's a\U000323b0'll 1\U00011de0't")
@given(st.text(st.characters(exclude_categories=["Cs"])) | st.text("aeinst -'\n1é"))
@settings(max_examples=500, deadline=None, database=None)
def test_encoding_matches_reference_for_arbitrary_text(
    vocabulary, merging_encoder, text
):
    ids = bpe.encoder_of(vocabulary).encode([text])
    assert ids.to_pylist() == [merging_encoder.encode_ordinary(text)]


@pytest.mark.parametrize("seed", range(20))
def test_handles_arbitrary_rank_order_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    multibyte_tokens = {
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))): None for _ in range(60)
    }
    tokens = (*(bytes([byte]) for byte in range(256)), *multibyte_tokens)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(200)]
    encoded = bpe.Encoder(bpe.Vocabulary(tokens, ".+")).encode(texts)
    assert encoded.to_pylist() == list(map(reference.encode_ordinary, texts))


def test_comparisons_scale_linearly_with_word_length(vocabulary):
    def count_comparisons(length):
        encoder = bpe.Encoder(vocabulary)
        encoder.encode_piece("".join(random.Random(0).choices("etaoin", k=length)))
        cache_stats = encoder._compatible.cache_info()
        return cache_stats.hits + cache_stats.misses

    assert count_comparisons(40_000) < 4.2 * count_comparisons(10_000)


def test_full_piece_cache_does_not_change_encoding(
    vocabulary, merging_encoder, monkeypatch
):
    monkeypatch.setattr(bpe, "REMEMBERED_PIECES", 5)
    text = prose(1, 300)
    ids = bpe.Encoder(vocabulary).encode([text])
    assert ids.to_pylist() == [merging_encoder.encode_ordinary(text)]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [None, [], [0, None], [-1], [len(vocabulary.tokens)], [0]]
    df = frame(spark, enumerate(id_lists), "doc_id long, token_ids array<int>")
    expected = [None, b"", None, None, None, vocabulary.tokens[0]]
    assert collect_by_doc_id(bpe.decode(df, vocabulary), "decoded") == dict(
        enumerate(expected)
    )

    packed_ids = [
        None,
        b"",
        bytes(5),
        b"\xff" * 4,
        struct.pack("<I", len(vocabulary.tokens)),
        bytes(4),
    ]
    df = frame(spark, enumerate(packed_ids), "doc_id long, token_ids binary").coalesce(
        1
    )
    assert collect_by_doc_id(bpe.decode(df, vocabulary), "decoded") == dict(
        enumerate(expected)
    )


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary((b"a", b"b"))
