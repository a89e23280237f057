"""Text conversion between Spark, Arrow and NumPy, and array utilities shared by the kernels."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from grantbook.shipping import ship_library

# Approximate bytes of text per kernel call; a longer text gets its own chunk. This bounds the
# kernel's working memory and improves CPU cache locality.
CHUNK_SIZE = 1 << 18

# An odd multiplier with well-distributed bits (2^64 / golden ratio), and its inverse modulo 2^64.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 64)


def chunked_udf(
    spark: SparkSession, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to a column in chunks of bounded size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in iter_chunk_slices(_sizes(values)):
                yield kernel(values[chunk])

    ship_library(spark)
    return arrow_udf(apply, return_type)


def map_chunks(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map each chunk of ``df``, sized by ``text``, to zero or more rows matching ``schema``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(_sizes(batch["text"])):
                yield kernel(batch[chunk])

    ship_library(df.sparkSession)
    return df.mapInArrow(apply, schema)


def iter_chunk_slices(sizes: np.ndarray, limit: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield consecutive slices of total size up to ``limit``; oversized items get their own."""
    offsets = sizes_to_offsets(sizes + 1)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def _sizes(values: pa.Array) -> np.ndarray:
    """Compute each value's size recursively: string and binary bytes, plus one per other item."""
    if pa.types.is_struct(values.type):
        return sum(map(_sizes, values.flatten()))
    if pa.types.is_list(values.type):
        counts = values.value_lengths().fill_null(0).to_numpy()
        if pa.types.is_primitive(values.type.value_type):
            return counts
        offsets = sizes_to_offsets(counts)
        return range_sums(_sizes(values.flatten()), offsets[:-1], offsets[1:])
    if values.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(values).fill_null(0).to_numpy()
    return np.ones(len(values), np.int64)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``texts`` as a contiguous byte buffer and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``, with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the ``sizes`` of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = functools.reduce(
        np.logical_or, (column[1:] != column[:-1] for column in columns)
    )
    return changed


def range_sums(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the sum of ``values[start:stop]`` for each (start, stop) pair."""
    prefix_sums = sizes_to_offsets(values)
    return prefix_sums[stops] - prefix_sums[starts]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective (collision-free) bit mixer to unsigned 64-bit values."""
    hashes = (hashes ^ (hashes >> 32)) * np.uint64(_HASH_MULTIPLIER)
    return hashes ^ (hashes >> 29)


def range_hashes(
    symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each ``symbols[start:stop]``."""
    powers, inverses = _hash_powers(max(CHUNK_SIZE, len(symbols)) + 1)
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(powers[: len(symbols)] * symbols, out=prefix_sums[1:])
    polynomials = (prefix_sums[stops] - prefix_sums[starts]) * inverses[starts]
    return mix_hashes(mix_hashes(polynomials) + (stops - starts).astype(np.uint64))


@functools.lru_cache(maxsize=1)
def _hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.full(count, base, np.uint64).cumprod()
        for base in (_HASH_MULTIPLIER, _HASH_MULTIPLIER_INVERSE)
    )


def window_hashes(hashes: np.ndarray, width: int, input_width: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` items, given ``hashes`` of ``input_width`` windows."""
    for step in _doubling_steps(input_width, width):
        hashes = mix_hashes(hashes[:-step]) + hashes[step:]
    return mix_hashes(hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(1, width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(current_width: int, target_width: int) -> Iterator[int]:
    while current_width < target_width:
        step = min(current_width, target_width - current_width)
        yield step
        current_width += step
