"""Byte-level byte pair encoding (BPE) using greedy longest match with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: running BPE on the pair's bytes alone yields the same two tokens. The encoder
therefore never applies merges to a full text. It takes the longest matching token and, if the pair
is incompatible, tries a shorter token or backtracks over the previous one. Each position is
backtracked from at most once, so encoding takes linear time even for an arbitrarily long word.
"""

from __future__ import annotations

import base64
import functools
import itertools
import math
import re
import struct
from collections.abc import Iterable
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grantbook.llm.arrays import to_byte_buffer, chunked_udf, sizes_to_offsets
from grantbook.llm.documents import text_or_empty
from grantbook.llm.expressions import with_struct_fields

# Standard pre-tokenisation pattern. It splits text into pieces (contractions, words, numbers,
# punctuation and whitespace), and tokens never cross a piece boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that ``regex`` classifies as letters or numbers but that are unassigned in tiktoken's
# older Unicode tables. They are treated as unassigned when splitting, so the ids match tiktoken's.
NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CODE_POINT_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), NEWER_CODE_POINTS
)
# Check a single enclosing range first, which skips Latin text much faster.
_NEWER_CODE_POINT_PATTERN = re.compile(
    f"[{_NEWER_CODE_POINT_RANGES[0]}-{_NEWER_CODE_POINT_RANGES[-1]}](?<=[{_NEWER_CODE_POINT_RANGES}])"
)
_NONCHARACTER = "\uffff"

# Per-worker cache limits. They bound memory usage and do not affect results.
PAIR_CACHE_SIZE = 1 << 17
REMEMBERED_PIECES = 1 << 18
MAX_CACHED_PIECE_LENGTH = 64

_NO_TOKEN = -1


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens ordered by merge rank. A token's rank is also its id."""

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if len({token for token in self.tokens if len(token) == 1}) < 256:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one Base64 token and its rank per line. Executors don't need the file."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
        ranks = range(max(tokens_by_rank, default=0) + 1)
        return cls(tuple(tokens_by_rank.get(rank, b"") for rank in ranks), pattern)


class Encoder:
    """BPE encoder used within a task. Stores bytes as Latin-1 strings for automaton matching."""

    def __init__(self, vocabulary: Vocabulary):
        self._pattern = regex.compile(vocabulary.pattern)
        self._tokens = [token.decode("latin-1") for token in vocabulary.tokens]
        self._sizes = list(map(len, self._tokens))
        self._max_size = max(self._sizes)
        self._ranks = {token: rank for rank, token in enumerate(self._tokens) if token}

        # Each automaton state stores the longest token that is a prefix of the state's string.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._next_shorter = [_NO_TOKEN] * len(self._tokens)
        for token, rank in self._ranks.items():
            longest_id = _NO_TOKEN
            for prefix in itertools.accumulate(token):
                self._next_shorter[rank], longest_id = longest_id, self._ranks.get(
                    prefix, longest_id
                )
                self._automaton.add_word(prefix, longest_id)
        self._automaton.make_automaton()

        self._compatible = functools.lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._pieces = _PieceCache(self)

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return unpack_token_ids(self.encode_packed(texts))

    def encode_packed(self, texts: Iterable[str]) -> pa.BinaryArray:
        """Encode each text as token ids packed into little-endian unsigned 32-bit integers."""
        get_packed_ids = self._pieces.__getitem__
        return pa.array(
            [b"".join(map(get_packed_ids, self._split(text))) for text in texts],
            pa.binary(),
        )

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _NEWER_CODE_POINT_PATTERN.search(text):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(
            _NEWER_CODE_POINT_PATTERN.sub(_NONCHARACTER, text)
        )
        return [text[match.start() : match.end()] for match in matches]

    def encode_piece(self, piece: str) -> list[int]:
        """Encode one match of the split pattern. A piece in the vocabulary maps to a single id."""
        data = piece if piece.isascii() else piece.encode().decode("latin-1")
        return [self._ranks[data]] if data in self._ranks else self._backtrack(data)

    def _backtrack(self, data: str) -> list[int]:
        automaton = self._automaton
        sizes = self._sizes
        is_compatible = self._compatible
        dead_ends: set[int] = set()
        token_ids, position = [_NO_TOKEN], 0
        while lookahead := data[position : position + self._max_size]:
            token = automaton.get(lookahead[: automaton.longest_prefix(lookahead)])
            while position + sizes[token] in dead_ends or not is_compatible(
                token_ids[-1], token
            ):
                while (shorter_token := self._next_shorter[token]) == _NO_TOKEN:
                    dead_ends.add(position)
                    token = token_ids.pop()
                    position -= sizes[token]
                token = shorter_token
            token_ids.append(token)
            position += sizes[token]
        return token_ids[1:]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE (lowest rank first) on two tokens' bytes yields the same two tokens.

        The first token of a piece has no left neighbour, so it is checked against its own bytes.
        """
        pair = [self._tokens[token] for token in (left, right) if token != _NO_TOKEN]
        parts = list("".join(pair))
        while ranks := [
            self._ranks.get(a + b, math.inf) for a, b in itertools.pairwise(parts)
        ]:
            if (min_rank := min(ranks)) == math.inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == pair


class _PieceCache(dict):
    """Two-generation cache of packed ids by piece. After a rollover, only reused entries are kept."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self._encode = encoder.encode_piece
        self._older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if (packed := self._older.get(piece)) is None:
            ids = self._encode(piece)
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self._older = dict(self)
                self.clear()
            self[piece] = packed
        return packed


def unpack_token_ids(packed: pa.BinaryArray) -> pa.ListArray:
    """Unpack ids into lists. A null value or a byte length not divisible by 4 yields null."""
    is_valid = pc.equal(pc.bit_wise_and(pc.binary_length(packed), 3), 0).fill_null(
        False
    )
    data, offsets = to_byte_buffer(pc.if_else(is_valid, packed, b""))
    return pa.ListArray.from_arrays(
        offsets // 4, data.view("<i4"), mask=pc.invert(is_valid)
    )


@functools.lru_cache(maxsize=1)
def encoder_of(vocabulary: Vocabulary) -> Encoder:
    """Return the encoder for a vocabulary, cached per worker and reused across tasks."""
    return Encoder(vocabulary)


class Codec:
    """Encoder and decoder for use inside UDFs. The vocabulary is broadcast once."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    @functools.cached_property
    def encoder(self) -> Encoder:
        """The lazily initialised encoder."""
        return encoder_of(self._vocabulary.value)

    @functools.cached_property
    def _tokens(self) -> pa.BinaryArray:
        return pa.array(self._vocabulary.value.tokens, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes. A null list or an unknown id yields null."""
        flat_ids = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(is_known, flat_ids, None))
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Tokenise each row's full ``text`` into a ``token_ids`` column, without a shuffle.

    The column is an array or, if ``packed``, little-endian unsigned 32-bit integers that training
    code can memory-map. There are no special tokens: control strings are encoded as ordinary
    text. Null or empty text yields no ids, and duplicate rows are preserved.
    """
    codec = Codec(documents.sparkSession, vocabulary)

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoded = codec.encoder.encode_packed(texts.to_pylist())
        return encoded if packed else unpack_token_ids(encoded)

    encode_udf = chunked_udf(
        documents.sparkSession, encode_batch, "binary" if packed else "array<int>"
    )
    return documents.withColumn("token_ids", encode_udf(text_or_empty()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, packed or unpacked, into a binary ``decoded`` column.

    The result is binary because a list of ids may end partway through a character. A null list,
    or one containing a null, truncated or unknown id, yields null.
    """
    codec = Codec(df.sparkSession, vocabulary)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return codec.decode(
            ids if pa.types.is_list(ids.type) else unpack_token_ids(ids)
        )

    decode_udf = chunked_udf(df.sparkSession, decode_batch, "binary")
    return df.withColumn("decoded", decode_udf(col("token_ids")))


def encode_and_decode(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = True
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF, using one Python worker per task."""
    codec = Codec(documents.sparkSession, vocabulary)

    def round_trip_batch(texts: pa.Array) -> pa.StructArray:
        encoded = codec.encoder.encode_packed(texts.to_pylist())
        ids = unpack_token_ids(encoded)
        fields = [encoded if packed else ids, codec.decode(ids)]
        return pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

    id_type = "binary" if packed else "array<int>"
    round_trip_udf = chunked_udf(
        documents.sparkSession, round_trip_batch, f"token_ids {id_type}, decoded binary"
    )
    return with_struct_fields(documents, round_trip_udf(text_or_empty()))
