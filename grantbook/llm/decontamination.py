"""Detect benchmark contamination in a corpus, even when numbers, names and units were changed.

Documents and benchmark items are converted to templates (:mod:`grantbook.llm.templates`), and their
token windows are joined by hash. Matches with the same offset between item and document form an
*alignment*. An alignment counts only if its slots are substituted consistently: a value repeated in
the item always has the same replacement, and distinct names remain distinct. This distinguishes a
reparameterised question from unrelated text with the same wording.

Almost all corpus windows have no match, so a bounded-size Bloom filter of the benchmark windows
discards them before the join.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    expr,
    flatten,
    least,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from grantbook.llm import arrays
from grantbook.llm.characters import is_in_word_set
from grantbook.llm.documents import (
    DOCUMENT_KEY,
    keyed_rows,
    keyed_texts,
    text_or_empty,
    left_join_on_key,
)
from grantbook.llm.lexicon import UNITS
from grantbook.llm.templates import SlotMode, SlotType, TokenBatch
from grantbook.operators.joins import skew_join
from grantbook.sources.scratch import TemporaryTables, materialize

# The Bloom filter uses one 64-bit word per benchmark window, up to 32 MB. Beyond that, more false
# positives reach the join, but there are never false negatives.
MAX_FILTER_WORDS = 1 << 22

_WINDOW_SCHEMA = "template long, position int, n_tokens int, slots array<tinyint>, values array<long>"


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Consistent alignments must cover ``min_tokens`` of the item's tokens, or all of a shorter item.
    An item with fewer than ``window`` tokens forms a single window. Template matching requires
    ``min_literals`` non-slot tokens per window, since a sequence of numbers or names would match
    any table. Other windows must match verbatim, and items with fewer than ``min_literals`` tokens
    in total are too short to detect. An alignment is consistent if it has at most
    ``max_conflict_share`` conflicts per slot.
    """

    window: int = 8
    min_tokens: int = 13
    min_literals: int = 4
    max_conflict_share: float = 0.1


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Add a ``contaminated`` flag for rows matching a ``benchmark`` of ``item_id`` and ``text``.

    ``n_items`` is the number of items found in the row. ``item_id``, ``coverage`` (the fraction of
    item tokens matched) and ``reparameterised`` describe the item with the most ``matched_tokens``,
    and are null for clean rows. Ties are broken by the smallest id, and items with identical text
    are deduplicated to their smallest id. Null and empty texts never match, and duplicate rows are
    preserved.
    """
    flagged = left_join_on_key(
        documents, contaminated_keys(documents, benchmark, rules)
    )
    n_items = coalesce("n_items", lit(0))
    return flagged.withColumns({"n_items": n_items, "contaminated": n_items > 0})


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, leaving the columns unchanged."""
    flagged_keys = contaminated_keys(documents, benchmark, rules).select(*DOCUMENT_KEY)
    return skew_join(
        keyed_rows(documents), flagged_keys, DOCUMENT_KEY, "left_anti"
    ).select("row.*")


def contaminated_keys(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return each contaminated document's key and match details (see :func:`flag_contamination`)."""
    spark = documents.sparkSession
    with TemporaryTables(spark) as temp_tables:
        items = benchmark.groupBy(text_or_empty().alias("text")).agg(
            F.min("item_id").cast("long").alias("item_id")
        )
        item_windows, n_windows = temp_tables.write_counted(
            arrays.map_chunks(
                items.select(xxhash64("text").alias("item"), "item_id", "text"),
                functools.partial(_benchmark_windows, rules=rules),
                f"item long, item_id long, reading tinyint, {_WINDOW_SCHEMA}",
            )
        )
        shape_rows = (
            item_windows.select("reading", F.size("slots")).distinct().collect()
        )
        shapes = [(SlotMode(mode), width) for mode, width in shape_rows]
        shapes = shapes or [(SlotMode.TEMPLATE, rules.window)]
        bloom_filter = spark.sparkContext.broadcast(
            _BloomFilter.of(item_windows, n_windows)
        )
        document_windows = arrays.map_chunks(
            keyed_texts(documents),
            functools.partial(_candidate_windows, shapes=shapes, screen=bloom_filter),
            f"id long, variant long, reading tinyint, {_WINDOW_SCHEMA}",
        )
        candidates = document_windows.selectExpr(
            *DOCUMENT_KEY,
            "reading",
            "template",
            "position AS found_at",
            "values AS found_values",
        )
        matches = skew_join(candidates, item_windows, ["reading", "template"])
        return materialize(
            _summarise_contamination(_consistent_alignments(matches, rules), rules),
            "leaks",
        )


def _consistent_alignments(matches: DataFrame, rules: MatchRules) -> DataFrame:
    """Return the consistent alignments, each with at most one ``tokens`` entry per item token."""
    tokens_sql = """transform(slots, (slot, i) -> named_struct(
        'position', position + i, 'slot', slot,
        'value', values[i], 'found', get(found_values, i)))"""
    shift = (col("found_at") - col("position")).alias("shift")
    alignments = matches.groupBy(
        *DOCUMENT_KEY, "item", "item_id", "n_tokens", "reading", shift
    ).agg(array_distinct(flatten(collect_set(expr(tokens_sql)))).alias("tokens"))

    def count_distinct(slots: Column, *fields: str) -> Column:
        values = transform(
            slots, lambda slot: array(*(slot[field] for field in fields))
        )
        return F.size(array_distinct(values))

    slots = F.filter("tokens", lambda token: token["slot"] != SlotType.LITERAL.value)
    name_slots = F.filter("tokens", lambda token: token["slot"] == SlotType.NAME.value)
    substitution_conflicts = count_distinct(slots, "value", "found") - count_distinct(
        slots, "value"
    )
    name_collisions = count_distinct(name_slots, "value", "found") - count_distinct(
        name_slots, "found"
    )
    conflicts = substitution_conflicts + name_collisions
    return alignments.where(conflicts <= rules.max_conflict_share * F.size(slots))


def _summarise_contamination(alignments: DataFrame, rules: MatchRules) -> DataFrame:
    matched_positions = array_distinct(
        flatten(collect_set(sort_array("tokens.position")))
    )
    has_substitution = exists("tokens", lambda token: token["value"] != token["found"])
    matched_items = (
        alignments.groupBy(*DOCUMENT_KEY, "item", "item_id", "n_tokens")
        .agg(
            F.size(matched_positions).alias("matched_tokens"),
            bool_or(has_substitution).alias("reparameterised"),
        )
        .where(col("matched_tokens") >= least("n_tokens", lit(rules.min_tokens)))
        .withColumn("coverage", col("matched_tokens") / col("n_tokens"))
    )
    detail_columns = ("item_id", "matched_tokens", "coverage", "reparameterised")
    best_match = F.min(struct(-col("matched_tokens"), *detail_columns)).alias("best")
    per_document = matched_items.groupBy(*DOCUMENT_KEY).agg(
        count("*").alias("n_items"), best_match
    )
    return per_document.select(
        *DOCUMENT_KEY, "n_items", *(f"best.{name}" for name in detail_columns)
    )


@dataclass(frozen=True)
class _BloomFilter:
    """Blocked Bloom filter. A hash's low 18 bits select three bits; its next bits select the word."""

    words: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame, n_windows: int) -> _BloomFilter:
        size = min(MAX_FILTER_WORDS, 1 << n_windows.bit_length())
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(template >> {shift} & 63))" for shift in (0, 6, 12)
        )
        nonzero_words = (
            windows.groupBy(expr(f"template >> 18 & {size - 1}").alias("word"))
            .agg(expr(f"bit_or({bitmask_sql})").alias("bits"))
            .toArrow()
        )
        words = np.zeros(size, np.uint64)
        words[nonzero_words["word"].to_numpy()] = (
            nonzero_words["bits"].to_numpy().view(np.uint64)
        )
        return cls(words)

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that may be in the filter."""
        words = self.words[(hashes.view(np.int64) >> 18) & (len(self.words) - 1)]
        indices = np.flatnonzero(words >> (hashes & 63) & 1)
        for shift in (6, 12):
            indices = indices[
                words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices


def _benchmark_windows(items: pa.RecordBatch, rules: MatchRules) -> pa.RecordBatch:
    """Build the items' template windows, plus verbatim ones where a template could miss a copy."""
    tokens = TokenBatch.of(items["text"].to_pylist())
    sizes = np.diff(tokens.offsets)
    batches = []
    for width in range(max(1, min(rules.min_literals, rules.window)), rules.window + 1):
        item_indices = np.flatnonzero(np.minimum(sizes, rules.window) == width)
        starts = arrays.concat_ranges(
            tokens.offsets[item_indices], sizes[item_indices] - width + 1
        )
        is_covered = np.zeros(len(starts), bool)
        # Whether a window's first word is a unit depends on the text before the window.
        is_context_independent = ~is_in_word_set(tokens.values[starts], UNITS)
        for mode in SlotMode:
            mode_tokens = tokens.reading(mode)
            n_literals = arrays.range_sums(
                mode_tokens.slots == SlotType.LITERAL, starts, starts + width
            )
            is_selected = (
                ~is_covered
                if mode is SlotMode.VERBATIM
                else n_literals >= rules.min_literals
            )
            is_covered |= is_selected & is_context_independent
            hashes = mode_tokens.template_hashes(width)
            batches.append(
                _build_window_batch(
                    items, mode_tokens, mode, hashes, starts[is_selected], width
                )
            )
    return pa.concat_batches(batches)


def _candidate_windows(
    texts: pa.RecordBatch,
    shapes: Sequence[tuple[SlotMode, int]],
    screen: Broadcast[_BloomFilter],
) -> pa.RecordBatch:
    """Return the document windows that pass the Bloom filter, for each given slot mode and width."""
    tokens = TokenBatch.of(texts["text"].to_pylist())
    batches = []
    for mode, width in shapes:
        mode_tokens = tokens.reading(mode)
        hashes = mode_tokens.template_hashes(width)
        starts = screen.value.candidates(hashes)
        batches.append(
            _build_window_batch(texts, mode_tokens, mode, hashes, starts, width)
        )
    return pa.concat_batches(batches)


def _build_window_batch(
    rows: pa.RecordBatch,
    tokens: TokenBatch,
    reading: SlotMode,
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Build one row per window in ``starts``, skipping windows that cross a text boundary."""
    text_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
    in_bounds = starts + width <= tokens.offsets[text_indices + 1]
    starts, text_indices = starts[in_bounds], text_indices[in_bounds]
    token_indices = (starts[:, None] + np.arange(width)).ravel()
    window_offsets = np.arange(len(starts) + 1) * width
    return pa.record_batch(
        {
            **{
                name: rows[name].take(text_indices)
                for name in rows.column_names
                if name != "text"
            },
            "reading": np.full(len(starts), reading, np.int8),
            "template": hashes[starts].view(np.int64),
            "position": (starts - tokens.offsets[text_indices]).astype(np.int32),
            "n_tokens": np.diff(tokens.offsets)[text_indices].astype(np.int32),
            "slots": pa.ListArray.from_arrays(
                window_offsets, tokens.slots[token_indices]
            ),
            "values": pa.ListArray.from_arrays(
                window_offsets, tokens.values[token_indices].view(np.int64)
            ),
        }
    )
