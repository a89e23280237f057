"""Exact substring deduplication using suffix arrays built by two-stage sorting.

See Itoh and Tanaka, "An efficient method for in memory construction of suffix arrays" (SPIRE 1999).
Only S-type suffixes (those smaller than their successors) are sorted by comparison. One scan over
the first-byte buckets then induces the order of the remaining, L-type suffixes. Adjacent suffixes
whose longest common prefix (LCP) covers a full window are occurrences of the same string.

Induced sorting needs contiguous text, so shards receive long ranges of it. Each passage is routed
by the first document that contains its anchor, so a copied range arrives intact in the same shard
as its source. See :mod:`grantbook.llm.repeats` for the rest of the pipeline.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    floor,
    length,
    min_by,
    shiftright,
    substring,
    transform,
    xxhash64,
)

from grantbook.llm import arrays, repeats
from grantbook.llm.documents import text_or_empty, left_join_on_key
from grantbook.llm.expressions import let
from grantbook.sources.scratch import TemporaryTables

MIN_BYTES = 100
ANCHOR_BYTES = 32
SHARD_BYTES = 1 << 17

_SUFFIX_BATCH_SIZE = 1 << 12


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset, and may overlap. Matches are computed on
    the original input and never cross document boundaries. ``shard_bytes`` is the approximate
    maximum shard size, and does not affect the result.

    Adds ``n_bytes``, ``removed_spans`` (maximal, as ``start`` and ``stop`` offsets into the UTF-8
    text), ``n_removed`` and ``kept_bytes``, where a removal may split a multi-byte character. Null,
    empty and short texts have nothing removed. Null ids sort last, different texts with the same id
    are ordered by hash, and duplicate rows count as one document.
    """
    search = SuffixArraySearch(
        min_bytes, min(ANCHOR_BYTES, (min_bytes + 1) // 2), shard_bytes
    )
    spans_df = search.repeated_spans(documents).withColumnRenamed(
        "spans", "removed_spans"
    )
    data = col("kept_bytes")
    spans = col("removed_spans")

    def extract_retained(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return substring(
                data, span["start"] + 1, span["stop"] - span["start"]
            ).cast("string")

        return transform(repeats.complement_spans(spans, length(data)), extract_span)

    initial_cols = {
        "removed_spans": coalesce(spans, repeats.empty_spans()),
        "kept_bytes": text_or_empty().cast("binary"),
    }
    output_cols = {
        "n_bytes": length(data).cast("long"),
        "n_removed": repeats.total_span_length(spans),
        "kept_bytes": array_join(let(data, extract_retained), "").cast("binary"),
    }
    return (
        left_join_on_key(documents, spans_df)
        .withColumns(initial_cols)
        .withColumns(output_cols)
    )


class SuffixArraySearch(repeats.RepeatSearch):
    """Byte-level repeat search backed by suffix arrays."""

    def units(self, texts: pa.Array) -> repeats.UnitBatch:
        return repeats.UnitBatch(*arrays.to_byte_buffer(texts))

    def anchors(
        self, units: repeats.UnitBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        block_anchors = []
        for offset in range(
            0, max(1, len(units.data) - self.width + 1), arrays.CHUNK_SIZE
        ):
            block = units.data[offset : offset + arrays.CHUNK_SIZE + self.width - 1]
            itemsize = 8 if min(self.anchor_width, len(block)) >= 8 else 1
            packed = (
                _sliding_window_view(block, itemsize)
                .view(f"<u{itemsize}")
                .astype(np.uint64)
            )
            hashes = arrays.window_hashes(packed, self.anchor_width, itemsize)
            starts, minimizers = repeats.select_minimizers(
                hashes, self.width - self.anchor_width + 1
            )
            block_anchors.append(
                (starts + offset, minimizers + offset, hashes[minimizers])
            )
        return tuple(map(np.concatenate, zip(*block_anchors)))

    def anchor_facts(self) -> list[Column]:
        # Use each text's hash as its base offset, so nearby global positions share a text.
        return [min_by(shiftright("variant", 1) + col("start"), "id").alias("source")]

    def plan(self, anchors: DataFrame, scratch: TemporaryTables) -> DataFrame:
        """Assign shards, co-locating anchors that are consecutive in their earliest document."""
        range_id = expr(f"source DIV {self.capacity}")
        running_load = F.sum("load").over(
            Window.partitionBy(range_id).orderBy("source", "anchor")
        )
        shard = xxhash64(range_id, floor(running_load / self.capacity))
        return anchors.select("anchor", shard.alias("shard"))

    def continues(self, passages: dict[str, np.ndarray]) -> np.ndarray:
        can_merge = ~arrays.changes(
            passages["text"], passages["shard"], passages["salted"]
        )
        can_merge[1:] &= (
            passages["start"][1:] == passages["start"][:-1] + passages["windows"][:-1]
        )
        return can_merge

    def later_windows(
        self, passages: pa.RecordBatch, units: repeats.UnitBatch
    ) -> np.ndarray:
        order = suffix_array(units.data, self.width)
        group_starts = np.flatnonzero(
            lcp_array(units.data, order, self.width) < self.width
        )
        # Exclude suffixes whose window would cross into the next passage.
        is_window = np.zeros(len(order), bool)
        is_window[
            arrays.concat_ranges(units.offsets[:-1], passages["windows"].to_numpy())
        ] = True
        first_pos = np.minimum.reduceat(
            np.where(is_window[order], order, len(order)), group_starts
        )
        is_window[first_pos[first_pos < len(order)]] = False
        return is_window


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of ``data``, sorted by the first ``depth`` bytes of each suffix."""
    run_starts = np.flatnonzero(arrays.changes(data))
    run_lengths = np.diff(run_starts, append=len(data))
    # All suffixes in a run of equal bytes are S-type if a larger byte follows the run.
    is_s_run = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)[
        : len(run_starts)
    ]
    is_s_type = np.repeat(is_s_run, run_lengths)

    s_suffixes = np.flatnonzero(is_s_type)
    s_suffixes = s_suffixes[_sort_directly(data, s_suffixes, depth)]

    # Within each bucket, L-type suffixes sort before S-type suffixes.
    bucket_offsets = arrays.sizes_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    order = np.empty(len(data), np.int64)
    order[arrays.concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes
    if len(data):
        _induce_l_type_suffixes(
            data, is_s_type, np.repeat(run_lengths, run_lengths), bucket_offsets, order
        )
    return order


def _sort_directly(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Argsort the suffixes at ascending ``positions`` by ``depth`` bytes, shorter first on ties."""
    keys = _sliding_window_view(np.append(data, np.zeros(depth, np.uint8)), depth)[
        positions[::-1]
    ]
    return len(positions) - 1 - np.argsort(keys, kind="stable")


def _induce_l_type_suffixes(
    data: np.ndarray,
    is_s_type: np.ndarray,
    run_lengths: np.ndarray,
    bucket_offsets: np.ndarray,
    order: np.ndarray,
) -> None:
    """Insert the L-type suffixes into ``order`` in place by induced sorting.

    Scans buckets in ascending order, appending each suffix's L-type predecessor to its own bucket.
    """
    heads = bucket_offsets[:-1].copy()
    order[heads[data[-1]]] = len(data) - 1
    heads[data[-1]] += 1
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        start = bucket_offsets[byte]
        stop = bucket_offsets[byte + 1]
        # The bucket already holds the last suffix of each L-type run. A sequential scan would add
        # the second-to-last of each, then the third-to-last, and so on; this vectorises that scan.
        run_ends = order[start : heads[byte]]
        lengths = run_lengths[run_ends]
        distances = arrays.concat_ranges(np.zeros_like(lengths), lengths)
        run_positions = np.repeat(run_ends, lengths) - distances
        order[start : start + len(distances)] = run_positions[
            np.argsort(distances, kind="stable")
        ]

        prev = order[start:stop] - 1
        prev = prev[(prev >= 0) & ~is_s_type[prev] & (data[prev] > byte)]
        counts = np.bincount(data[prev], minlength=256)
        order[arrays.concat_ranges(heads, counts)] = prev[
            np.argsort(data[prev], kind="stable")
        ]
        heads += counts


def lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's LCP length with the previous one in ``order``, capped at ``depth``."""
    prefixes = _sliding_window_view(
        np.append(data, np.zeros(depth + 1, np.uint8)), depth + 1
    )
    lcp = np.zeros(len(order), np.int64)
    for start in range(1, len(order), _SUFFIX_BATCH_SIZE):
        block = order[start - 1 : start + _SUFFIX_BATCH_SIZE]
        rows = prefixes[block].view(np.uint8).reshape(len(block), -1)
        mismatch = rows[1:] != rows[:-1]
        mismatch[:, depth] = True
        min_lengths = len(data) - np.maximum(block[1:], block[:-1])
        lcp[start : start + len(mismatch)] = np.minimum(
            mismatch.argmax(axis=1), min_lengths
        )
    return lcp


def _sliding_window_view(data: np.ndarray, size: int) -> np.ndarray:
    """Return a zero-copy view with one element per sliding window of ``size`` bytes."""
    return np.ndarray((len(data) - size + 1,), f"V{size}", data, strides=(1,))
