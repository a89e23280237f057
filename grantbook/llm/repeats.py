"""Shared pipeline for finding duplicate windows in a corpus with a sharded suffix index.

A window is a fixed number of consecutive *units* (words or bytes) in one document. It is a
duplicate if it also occurs earlier in the corpus. No single task can index the whole corpus, and
shuffling every window would move it many times over. Each window therefore selects an *anchor*, or
minimizer: the short run of units inside it with the smallest hash. Equal windows select the same
anchor at the same offset, and adjacent windows usually share one. Consecutive windows that share an
anchor form a *passage*.

1. Count the anchors. A unique anchor cannot be in a repeated window, so its text is not shuffled.
2. Assign each repeated anchor to a *shard* of bounded size. The two implementations differ in how.
3. Fetch those passages and use the implementation's index to find the duplicates in each shard.
4. Salt anchors that are too frequent for one shard across several. Windows that are the first
   occurrence in their own shard select longer anchors, and those that still share an anchor are
   compared across shards.

Hashes are used only for partitioning. Windows are always compared by content.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from grantbook.llm import arrays
from grantbook.llm.documents import DOCUMENT_KEY, keyed_texts
from grantbook.operators.joins import skew_join
from grantbook.sources.scratch import TemporaryTables, materialize

_LOCATION_SCHEMA = "id long, variant long, start int, windows int"
_SORT_COLUMNS = ("id", "variant", "start")

# Each round of longer anchors divides the number of window units outside the anchor by this factor.
_NARROWING = 4


@dataclass(frozen=True)
class UnitBatch:
    """A batch of tokenized texts. Unit ``u`` is ``data[starts[u]:stops[u]]``, or a byte if unset."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray | None = None
    stops: np.ndarray | None = None

    def cut(self, first_unit: np.ndarray, n_units: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of ``n_units`` units starting at each ``first_unit``."""
        start, stop = first_unit, first_unit + n_units
        if self.starts is not None:
            start, stop = self.starts[start], self.stops[stop - 1]
        data = self.data.tobytes()
        return pa.array(
            [data[a:b] for a, b in zip(start.tolist(), stop.tolist())], pa.binary()
        )


@dataclass(frozen=True)
class RepeatSearch(ABC):
    """Base class for finding duplicate ``width``-unit windows in shards of ~``capacity`` units."""

    width: int
    anchor_width: int
    capacity: int

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_width <= self.width or self.capacity < 1:
            raise ValueError("Needs a positive width and capacity")

    @abstractmethod
    def units(self, texts: pa.Array) -> UnitBatch:
        """Tokenize texts into units."""

    @abstractmethod
    def anchors(self, units: UnitBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's first window, anchor position and anchor hash.

        The texts are treated as concatenated. Windows that cross a text boundary are removed later.
        """

    @abstractmethod
    def plan(self, anchors: DataFrame, scratch: TemporaryTables) -> DataFrame:
        """Assign each ``anchor`` to a ``shard``. No input anchor's ``load`` exceeds the capacity."""

    @abstractmethod
    def later_windows(self, passages: pa.RecordBatch, units: UnitBatch) -> np.ndarray:
        """Return a mask of the units that start a window seen earlier in these passages."""

    def anchor_facts(self) -> list[Column]:
        """Return any additional per-anchor aggregates that :meth:`plan` needs."""
        return []

    def normalised(self, texts: pa.Array) -> pa.Array:
        """Normalize texts so that equal windows are byte-identical."""
        return texts

    def continues(self, passages: dict[str, np.ndarray]) -> np.ndarray:
        """Return a mask of the passages that can be merged with the previous one for the shuffle."""
        return np.zeros(len(passages["start"]), bool)

    def repeated_spans(self, documents: DataFrame) -> DataFrame:
        """Return the key of each document with duplicate windows, and the ``spans`` they cover.

        Spans are maximal, sorted, half-open unit ranges ``[start, stop)``.
        """
        texts = keyed_texts(documents).withColumn("text", col("text").cast("binary"))
        with TemporaryTables(documents.sparkSession) as scratch:
            candidates = self._wanted_passages(texts, scratch)
            passages = arrays.map_chunks(
                skew_join(texts, candidates, DOCUMENT_KEY),
                self._fetch,
                f"shard long, salted boolean, {_LOCATION_SCHEMA}, lead int, text binary",
            )
            by_shard = passages.repartition("shard").sortWithinPartitions("shard")
            shard_results = scratch.write(
                by_shard.mapInArrow(self._judge, f"{_LOCATION_SCHEMA}, text binary")
            )
            duplicates = shard_results.where("text IS NULL").drop("text")
            unresolved = shard_results.where("text IS NOT NULL")
            duplicates = duplicates.unionByName(
                self._later_across_shards(unresolved, scratch)
            )
            return materialize(self._covered(duplicates), "repeats")

    def _wanted_passages(
        self, texts: DataFrame, output_scratch: TemporaryTables
    ) -> DataFrame:
        """Return each document's ``passages`` that have a repeated anchor, with their shards."""
        with TemporaryTables(texts.sparkSession) as scratch:
            schema = f"anchor long, {_LOCATION_SCHEMA}, lead int"
            passages = scratch.write(arrays.map_chunks(texts, self._cut, schema))
            n_units = col("windows") + (self.width - 1)
            anchor_stats = passages.groupBy("anchor").agg(
                F.count("*").alias("count"),
                F.sum(n_units).alias("load"),
                *self.anchor_facts(),
            )
            repeated_anchors = scratch.write(
                anchor_stats.where("count > 1").drop("count")
            )

            n_salts = ceil(col("load") / self.capacity).alias("salts")
            skewed_anchors = repeated_anchors.select("anchor", n_salts).where(
                "salts > 1"
            )
            shard_plan = self.plan(
                repeated_anchors.where(col("load") <= self.capacity), scratch
            )
            assignments = shard_plan.unionByName(
                skewed_anchors, allowMissingColumns=True
            )
            salt = pmod(
                xxhash64(*DOCUMENT_KEY, floor(col("start") / self.width)), col("salts")
            )
            passage = struct(
                "start",
                "windows",
                "lead",
                coalesce("shard", xxhash64("anchor", salt)).alias("shard"),
                col("shard").isNull().alias("salted"),
            )
            assigned_passages = skew_join(passages, assignments, "anchor")
            return output_scratch.write(
                _collect_sorted_per_document(assigned_passages, passage, "passages")
            )

    def _cut(self, texts: pa.RecordBatch) -> pa.RecordBatch:
        """Split a batch of texts into passages. ``lead`` is the anchor's offset in the passage."""
        units = self.units(texts["text"])
        text_idx, first_unit, n_windows, positions, hashes = self._passages_in(units)
        return pa.record_batch(
            {
                "anchor": hashes.view(np.int64),
                **_build_location_columns(
                    texts, text_idx, first_unit - units.offsets[text_idx], n_windows
                ),
                "lead": (positions - first_unit).astype(np.int32),
            }
        )

    def _passages_in(self, units: UnitBatch) -> tuple[np.ndarray, ...]:
        """Return each passage's text index, first unit, window count, anchor position and hash."""
        starts, positions, hashes = self.anchors(units)
        stops = np.append(starts[1:], units.offsets[-1])

        eligible_texts = np.flatnonzero(np.diff(units.offsets) >= self.width)
        first_window = units.offsets[eligible_texts]
        last_window = units.offsets[eligible_texts + 1] - self.width
        first_passage = np.searchsorted(starts, first_window, "right") - 1
        counts = np.searchsorted(starts, last_window, "right") - first_passage
        passage_idx = arrays.concat_ranges(first_passage, counts)
        text_idx = arrays.sizes_to_group_ids(counts)
        start = np.maximum(starts[passage_idx], first_window[text_idx])
        stop = np.minimum(stops[passage_idx], last_window[text_idx] + 1)
        return (
            eligible_texts[text_idx],
            start,
            stop - start,
            positions[passage_idx],
            hashes[passage_idx],
        )

    def _fetch(self, texts: pa.RecordBatch) -> pa.RecordBatch:
        """Extract the candidate passages and their content from a batch of texts."""
        texts = _deduplicate_batch(texts, DOCUMENT_KEY)
        units = self.units(texts["text"])
        flattened = texts["passages"].flatten()
        candidates = {
            name: np.asarray(flattened.field(name)) for name in flattened.type.names
        }
        candidates["text"] = arrays.sizes_to_group_ids(
            texts["passages"].value_lengths().to_numpy()
        )

        group_starts = np.flatnonzero(~self.continues(candidates))
        n_windows = np.add.reduceat(candidates["windows"], group_starts)
        text_idx = candidates["text"][group_starts]
        start = candidates["start"][group_starts]
        return pa.record_batch(
            {
                "shard": candidates["shard"][group_starts],
                "salted": candidates["salted"][group_starts],
                **_build_location_columns(texts, text_idx, start, n_windows),
                "lead": candidates["lead"][group_starts],
                "text": units.cut(
                    units.offsets[text_idx] + start, n_windows + self.width - 1
                ),
            }
        )

    def _judge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield runs of duplicate windows, plus runs needing a cross-shard check (with ``text``)."""
        for shard_batch in _rebatch_by_shard(batches):
            passages = _deduplicate_batch(shard_batch, _SORT_COLUMNS)
            units = self.units(passages["text"])
            is_duplicate = self.later_windows(passages, units)
            n_salted_windows = passages["windows"].to_numpy() * np.asarray(
                passages["salted"]
            )
            is_salted = np.zeros_like(is_duplicate)
            is_salted[arrays.concat_ranges(units.offsets[:-1], n_salted_windows)] = True
            for mask, include_text in (
                (is_duplicate, False),
                (is_salted & ~is_duplicate, True),
            ):
                passage_idx, first_unit, n_windows = _find_true_runs(
                    mask, units.offsets
                )
                start = (
                    passages["start"].to_numpy()[passage_idx]
                    + first_unit
                    - units.offsets[passage_idx]
                )
                content = pa.nulls(len(passage_idx), pa.binary())
                if include_text:
                    content = units.cut(first_unit, n_windows + self.width - 1)
                yield pa.record_batch(
                    {
                        **_build_location_columns(
                            passages, passage_idx, start, n_windows
                        ),
                        "text": content,
                    }
                )

    def _later_across_shards(
        self, runs: DataFrame, scratch: TemporaryTables
    ) -> DataFrame:
        """Find cross-shard duplicate windows in ``runs``. Identical runs are matched as a whole."""
        runs = scratch.write(_flag_first_occurrence(runs))
        candidates = self._sharing_longer_anchors(
            runs.where("is_first").drop("is_first"), scratch
        )
        windows = arrays.map_chunks(
            candidates, self._single_windows, f"{_LOCATION_SCHEMA}, text binary"
        )
        flagged = runs.unionByName(_flag_first_occurrence(windows))
        return flagged.where("NOT is_first").drop("text", "is_first")

    def _sharing_longer_anchors(
        self, runs: DataFrame, scratch: TemporaryTables
    ) -> DataFrame:
        """Return the parts of ``runs`` whose anchors still repeat at nearly the window width.

        A common phrase produces a frequent anchor even though the surrounding windows mostly
        differ. Those are pruned here per passage, before runs are exploded into individual windows.
        """
        margin = self.width - self.anchor_width
        while (margin := margin // _NARROWING) > 1:
            refined_search = replace(self, anchor_width=self.width - margin)
            passages, count = scratch.write_counted(
                arrays.map_chunks(
                    runs,
                    refined_search._recut,
                    f"anchor long, {_LOCATION_SCHEMA}, text binary",
                )
            )
            if not count:
                return passages.drop("anchor")
            repeated_anchors = passages.groupBy("anchor").count().where("count > 1")
            runs = skew_join(
                passages, repeated_anchors.hint("merge"), "anchor", "left_semi"
            ).drop("anchor")
        return runs

    def _recut(self, runs: pa.RecordBatch) -> pa.RecordBatch:
        """Split a batch of runs into passages, with their content and document offsets."""
        units = self.units(runs["text"])
        run_idx, first_unit, n_windows, _, hashes = self._passages_in(units)
        start = runs["start"].to_numpy()[run_idx] + first_unit - units.offsets[run_idx]
        return pa.record_batch(
            {
                "anchor": hashes.view(np.int64),
                **_build_location_columns(runs, run_idx, start, n_windows),
                "text": units.cut(first_unit, n_windows + self.width - 1),
            }
        )

    def _single_windows(self, runs: pa.RecordBatch) -> pa.RecordBatch:
        units = self.units(self.normalised(runs["text"]))
        n_windows = runs["windows"].to_numpy()
        run_idx = arrays.sizes_to_group_ids(n_windows)
        start = arrays.concat_ranges(runs["start"].to_numpy(), n_windows)
        content = units.cut(
            arrays.concat_ranges(units.offsets[:-1], n_windows), self.width
        )
        return pa.record_batch(
            {
                **_build_location_columns(runs, run_idx, start, np.ones_like(run_idx)),
                "text": content,
            }
        )

    def _covered(self, duplicates: DataFrame) -> DataFrame:
        """Merge each document's runs of windows into the maximal spans of units they cover."""
        stop = col("start") + col("windows") + (self.width - 1)
        document_runs = _collect_sorted_per_document(
            duplicates, struct("start", stop.alias("stop")), "runs"
        )
        # Runs never share a window, so sorting by start also sorts by stop.
        first_runs = "filter(runs, (run, i) -> i = 0 OR run.start > runs[i - 1].stop)"
        last_runs = "filter(runs, (run, i) -> i = size(runs) - 1 OR runs[i + 1].start > run.stop)"
        spans = f"zip_with({first_runs}, {last_runs}, (a, b) -> struct(a.start, b.stop)) AS spans"
        return document_runs.selectExpr(*DOCUMENT_KEY, spans)


def select_minimizers(
    hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the leftmost minimum in each window of ``window_size`` hashes, by upper 32 bits.

    Return the window indices at which the minimizer changes, and the minimizer positions.
    """
    position_mask = np.uint64(0xFFFFFFFF)
    packed = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    minimizers = arrays.window_minima(packed, window_size)
    starts = np.flatnonzero(arrays.changes(minimizers))
    return starts, (minimizers[starts] & position_mask).astype(np.int64)


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast("array<struct<start: int, stop: int>>")


def total_span_length(spans: Column) -> Column:
    """Return the total length of ``spans``."""
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, span: acc + span["stop"] - span["start"])


def complement_spans(spans: Column, size: Column) -> Column:
    """Return the ranges of ``[0, size)`` that ``spans`` do not cover."""
    gaps = zip_with(
        concat(array(lit(0)), spans["stop"]),
        concat(spans["start"], array(size)),
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["stop"])


def _collect_sorted_per_document(df: DataFrame, item: Column, alias: str) -> DataFrame:
    """Collect each document's distinct items into a sorted array, bounded by its unit count."""
    return df.groupBy(*DOCUMENT_KEY).agg(sort_array(collect_set(item)).alias(alias))


def _flag_first_occurrence(runs: DataFrame) -> DataFrame:
    location = struct(*_SORT_COLUMNS)
    first_locations = (
        runs.groupBy("text").agg(F.min(location).alias("first")).hint("merge")
    )
    is_first = location == col("first")
    return skew_join(runs, first_locations, "text").select(
        *runs.columns, is_first.alias("is_first")
    )


def _build_location_columns(
    batch: pa.RecordBatch, row_idx: np.ndarray, start: np.ndarray, n_windows: np.ndarray
) -> dict[str, np.ndarray]:
    keys = {name: batch[name].to_numpy()[row_idx] for name in DOCUMENT_KEY}
    return {
        **keys,
        "start": start.astype(np.int32),
        "windows": n_windows.astype(np.int32),
    }


def _deduplicate_batch(
    batch: pa.RecordBatch, key_columns: tuple[str, ...]
) -> pa.RecordBatch:
    """Return one row per distinct key, sorted by ``key_columns``."""
    columns = [batch[name].to_numpy() for name in key_columns]
    order = np.lexsort(columns[::-1])
    return batch.take(order[arrays.changes(*(column[order] for column in columns))])


def _find_true_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the segment, start and length of each run of true values, split at ``offsets``."""
    positions = np.flatnonzero(mask)
    segment_ids = arrays.sizes_to_group_ids(np.diff(offsets))[positions]
    run_starts = np.flatnonzero(
        arrays.changes(positions - np.arange(len(positions)), segment_ids)
    )
    return (
        segment_ids[run_starts],
        positions[run_starts],
        np.diff(run_starts, append=len(positions)),
    )


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no shard is split across batches. Input must be sorted by shard."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(arrays.changes(rows["shard"].to_numpy()))
        sizes = np.add.reduceat(pc.binary_length(rows["text"]).to_numpy(), starts)
        bounds = np.append(starts, len(rows))
        *complete, last = (
            rows[bounds[chunk.start] : bounds[chunk.stop]]
            for chunk in arrays.iter_chunk_slices(sizes)
        )
        yield from complete
        pending = [last]
    yield from pending
