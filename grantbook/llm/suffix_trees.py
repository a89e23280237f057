"""Word sequence deduplication using prefix-partitioned suffix trees.

See Mansour, Allam, Skiadopoulos and Kalnis, "ERA: efficient serial and parallel suffix tree
construction for very long strings" (VLDB 2012). Suffixes are partitioned by their first word. A
partition that does not fit in memory is split recursively by extending its prefix by one word. The
suffixes under a prefix form a subtree of the corpus's suffix tree, built independently by one task.

The tree is sparse: it holds the suffixes that start at an anchor (:mod:`grantbook.llm.repeats`),
and every window contains one. An internal node is a right-maximal repeat. It is extended to the
left as far as its leaves match, and is reported once it covers a full window.

An anchor's hash encodes its path in the tree. Byte n is a hash of the first n words, so suffixes
with a common n-word prefix share n bytes, and partitions can be planned before any text is
shuffled. Prefixes whose hashes collide simply share a partition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from grantbook.llm import arrays, repeats
from grantbook.llm.documents import text_or_empty, left_join_on_key, split_words
from grantbook.llm.expressions import let
from grantbook.operators.joins import skew_join
from grantbook.sources.scratch import TemporaryTables

MIN_WORDS = 20
ANCHOR_WORDS = 8
GROUP_WORDS = 1 << 15


def remove_repeated_words(
    documents: DataFrame, min_words: int = MIN_WORDS, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset, and may overlap. Words are split on
    ASCII whitespace and compared exactly. Matches are computed on the original input and never
    cross document boundaries. ``group_words`` is the approximate maximum subtree size, and does not
    affect the result.

    Adds ``n_words``, ``removed_spans`` (maximal, as zero-based ``start`` and ``stop`` word
    indices), ``n_removed`` and ``kept_text``, the remaining words joined by single spaces. Null,
    empty and short texts have nothing removed. Null ids sort last, different texts with the same id
    are ordered by hash, and duplicate rows count as one document.
    """
    search = SuffixTreeSearch(
        min_words, min(ANCHOR_WORDS, (min_words + 1) // 2), group_words
    )
    spans_df = search.repeated_spans(documents).withColumnRenamed(
        "spans", "removed_spans"
    )
    spans = col("removed_spans")

    def extract_retained(words: Column) -> Column:
        # Look up words by index: slice() in a loop would copy the whole array for each gap.
        gaps = repeats.complement_spans(spans, size(words))
        indices = transform(gaps, lambda gap: sequence(gap["start"], gap["stop"] - 1))
        retained_words = transform(flatten(indices), lambda i: words[i])
        return when(size(spans) == 0, words).otherwise(retained_words)

    initial_cols = {
        "removed_spans": coalesce(spans, repeats.empty_spans()),
        "kept_text": split_words(text_or_empty()),
    }
    output_cols = {
        "n_words": size("kept_text").cast("long"),
        "n_removed": repeats.total_span_length(spans),
        "kept_text": array_join(let(col("kept_text"), extract_retained), " "),
    }
    return (
        left_join_on_key(documents, spans_df)
        .withColumns(initial_cols)
        .withColumns(output_cols)
    )


class SuffixTreeSearch(repeats.RepeatSearch):
    """Word-level repeat search backed by suffix trees."""

    def units(self, texts: pa.Array) -> repeats.UnitBatch:
        data, offsets = arrays.to_byte_buffer(texts)
        data = np.insert(data, offsets[1:], ord(" "))
        starts, stops = arrays.runs(
            (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        )
        word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        return repeats.UnitBatch(data, word_offsets, starts, stops)

    def normalised(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [b" ".join(text.split()) for text in texts.to_pylist()], pa.binary()
        )

    def anchors(
        self, units: repeats.UnitBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word_hashes = arrays.range_hashes(units.data, units.starts, units.stops)
        hashes = arrays.window_hashes(word_hashes, self.anchor_width)
        starts, minimizers = repeats.select_minimizers(
            hashes, self.width - self.anchor_width + 1
        )
        prefix_hash, path_hash = np.zeros((2, len(minimizers)), np.uint64)
        for offset in range(self.anchor_width):
            prefix_hash = arrays.mix_hashes(
                prefix_hash + word_hashes[minimizers + offset]
            )
            path_hash = path_hash << self._bits_per_word | prefix_hash >> (
                64 - self._bits_per_word
            )
        return starts, minimizers, path_hash

    @property
    def _bits_per_word(self) -> int:
        return 64 // self.anchor_width

    def plan(self, anchors: DataFrame, scratch: TemporaryTables) -> DataFrame:
        """Assign each anchor to a shard by its shortest prefix whose load is within capacity."""
        lengths = explode(sequence(lit(1), lit(self.anchor_width))).alias("length")
        dropped_bits = f"{self._bits_per_word} * ({self.anchor_width} - length)"
        prefix = expr(f"shiftrightunsigned(anchor, {dropped_bits})")
        prefixes = anchors.select("anchor", "load", lengths).withColumn(
            "prefix", prefix
        )
        loads = prefixes.groupBy("length", "prefix").agg(F.sum("load").alias("total"))
        oversized = scratch.write(
            loads.where(col("total") > self.capacity).drop("total")
        )
        within_capacity = skew_join(
            prefixes, oversized, ["length", "prefix"], "left_anti"
        )
        min_lengths = within_capacity.groupBy("anchor").agg(
            F.min("length").alias("length")
        )
        return min_lengths.select("anchor", xxhash64("length", prefix).alias("shard"))

    def later_windows(
        self, passages: pa.RecordBatch, units: repeats.UnitBatch
    ) -> np.ndarray:
        sizes = units.stops - units.starts
        word_bytes = units.data[arrays.concat_ranges(units.starts, sizes)]
        words = arrays.from_byte_buffer(
            word_bytes, arrays.sizes_to_offsets(sizes)
        ).dictionary_encode()
        words = words.indices.to_numpy()

        anchor_offsets = passages["lead"].to_numpy()
        anchors = units.offsets[:-1] + anchor_offsets
        max_shift = self.width - self.anchor_width
        tree = SuffixTree.of(
            _padded_word_windows(
                words, anchors, units.offsets[1:] - anchors, self.width, 1
            )
        )
        preceding = _padded_word_windows(
            words, anchors - 1, anchor_offsets, max_shift, -1
        )

        is_repeat = np.zeros(len(words), bool)
        left_context = np.zeros(len(anchors), np.int64)
        for shift in range(max_shift + 1):
            if shift:
                left_context = _factorize_pairs(left_context, preceding[:, shift - 1])
            leaves, nodes = tree.leaves_at_depth(self.width - shift)
            is_repeat[
                anchors[_find_duplicate_leaves(leaves, nodes, left_context[leaves])]
                - shift
            ] = True
        return is_repeat


@dataclass(frozen=True)
class SuffixTree:
    """A path-compressed trie of suffixes.

    Internal node ``n`` has string depth ``depths[n]``, and its incoming edge starts at depth
    ``parent_depths[n]``. Its subtree contains the ``sizes[n]`` suffixes starting at
    ``leaves[starts[n]]``.
    """

    leaves: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    depths: np.ndarray
    parent_depths: np.ndarray

    @classmethod
    def of(cls, suffixes: np.ndarray) -> SuffixTree:
        """Build the tree breadth-first from the rows of ``suffixes``."""
        n_suffixes, length = suffixes.shape
        leaves = np.arange(n_suffixes)
        starts, sizes, parent_depths = (
            np.array([value]) for value in (0, n_suffixes, 0)
        )
        levels = []
        while True:
            is_internal = sizes > 1
            starts = starts[is_internal]
            sizes = sizes[is_internal]
            parent_depths = parent_depths[is_internal]
            indices = arrays.concat_ranges(starts, sizes)
            nodes = arrays.sizes_to_group_ids(sizes)

            # An edge ends at the earliest mismatch between its first suffix and any of the others.
            mismatch = suffixes[leaves[indices]] != suffixes[leaves[starts]][nodes]
            lcp = np.where(mismatch.any(axis=1), mismatch.argmax(axis=1), length)
            depths = np.minimum.reduceat(lcp, arrays.sizes_to_offsets(sizes)[:-1])
            levels.append((starts, sizes, depths, parent_depths))

            is_branching = depths[nodes] < length
            if not is_branching.any():
                return cls(leaves, *map(np.concatenate, zip(*levels)))
            indices = indices[is_branching]
            nodes = nodes[is_branching]
            child_keys = _pack_pairs(nodes, suffixes[leaves[indices], depths[nodes]])
            child_order = np.argsort(child_keys)
            leaves[indices] = leaves[indices[child_order]]
            child_starts = np.flatnonzero(arrays.changes(child_keys[child_order]))
            starts = indices[child_starts]
            sizes = np.diff(child_starts, append=len(indices))
            parent_depths = depths[nodes[child_starts]]

    def leaves_at_depth(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes that share a ``depth``-symbol prefix with another, and their groups.

        Suffixes are grouped by their highest ancestor with a string depth of at least ``depth``.
        """
        spans_depth = (self.parent_depths < depth) & (depth <= self.depths)
        indices = arrays.concat_ranges(
            self.starts[spans_depth], self.sizes[spans_depth]
        )
        return self.leaves[indices], arrays.sizes_to_group_ids(self.sizes[spans_depth])


def _padded_word_windows(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int, step: int
) -> np.ndarray:
    """Read ``width`` words from each start in direction ``step``.

    Positions beyond a row's size are padded with a sentinel unique to that row.
    """
    columns = np.arange(width)
    sentinels = -1 - np.arange(len(starts), dtype=np.int32)
    windows = words.take(starts[:, None] + step * columns, mode="clip")
    return np.where(columns < sizes[:, None], windows, sentinels[:, None])


def _pack_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack each pair of 32-bit values into a 64-bit key that sorts primarily by ``first``."""
    return (first << 32) + second


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each distinct ``(first, second)`` pair as a dense integer id."""
    return np.unique(_pack_pairs(first, second), return_inverse=True)[1]


def _find_duplicate_leaves(
    leaves: np.ndarray, nodes: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Return all leaves except the smallest in each ``(node, context)`` group."""
    group_ids = _factorize_pairs(nodes, contexts)
    min_leaves = np.full(len(leaves), np.iinfo(np.int64).max)
    np.minimum.at(min_leaves, group_ids, leaves)
    return leaves[leaves != min_leaves[group_ids]]
