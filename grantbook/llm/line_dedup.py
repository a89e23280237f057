"""Deduplicate lines that occur in many documents, using an incrementally built index.

The index is a set of *runs*: Parquet tables of line hashes, all bucketed and sorted by hash. Each
new batch is shuffled once into the same buckets and sort-merge anti-joined with each run, which
neither shuffles nor sorts the runs. The remaining lines occur in no earlier batch, so this batch
supplies their ``keeper``: the id of the document that retains the line. The batch is then written
as a new run with those ids and its document count per line. Levelled compaction keeps the number
of runs small.
"""

from __future__ import annotations

import itertools
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    octet_length,
    percentile_approx,
    posexplode,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from grantbook.llm.documents import (
    MIN_ID_SENTINEL,
    DOCUMENT_KEY,
    WHITE_SPACE,
    keyed_rows,
    keyed_texts,
    text_or_empty,
    left_join_on_key,
)
from grantbook.llm.expressions import let
from grantbook.operators.joins import skew_join
from grantbook.session import get_shuffle_partitions, unless_set
from grantbook.sources.bucketed import MAX_BUCKETS, BucketSpec
from grantbook.sources.commit_log import CommitLog
from grantbook.sources.scratch import TemporaryTables, materialize

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5
BATCHES = 4
FANOUT = 3
LINES_PER_BUCKET = 1 << 23

_INDEX_ENTRY_SCHEMA = "line binary, documents long, keeper long"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Let Spark rely on the sort order within a bucket. It checks that each bucket is a single file.
SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def hashed_lines(
    documents: DataFrame, min_characters: int = MIN_CHARACTERS
) -> DataFrame:
    """Return the document key, line ``number`` and 128-bit ``line`` hash for each line.

    Lines are normalized by trimming ASCII whitespace and lowercasing A to Z. Those shorter than
    ``min_characters`` after trimming are skipped.
    """
    lines = keyed_texts(documents, MIN_ID_SENTINEL).select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("number", "line")
    )
    trimmed = btrim("line", lit(WHITE_SPACE))
    digest = sha2(translate(trimmed, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), 256)
    eligible_lines = lines.where(length(trimmed) >= min_characters)
    return eligible_lines.withColumn("line", unhex(substring(digest, 1, 32)))


class IndexRun(NamedTuple):
    """Metadata for a run: its directory name, compaction level and number of merged batches."""

    name: str
    level: int
    batches: int


class LineIndex:
    """A line hash index at ``path``, tracked by a commit log. Supports only one writer at a time.

    New runs start at level 0, and every other level holds one run. A level is compacted into the
    next when it reaches ``fanout ** (level + 1)`` batches. For a new index, ``buckets`` defaults to
    the session's shuffle partition count. Superseded runs stay on disk for active readers; any run
    not in the current :attr:`runs` can be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        fanout: int = FANOUT,
    ):
        if fanout < 2:
            raise ValueError("The fanout must be at least 2")
        self._spark = spark
        self._path = path
        self._fanout = fanout
        self._log = CommitLog(spark, f"{path}/_log")
        state = self._log.read(self._log.latest()) or {}
        self._buckets = state.get("buckets") or buckets or get_shuffle_partitions(spark)
        self._added: list[str] = state.get("added", [])
        self.runs = [IndexRun(*run) for run in state.get("runs", [])]

    def add(self, lines: DataFrame, batch_id: str) -> None:
        """Index the :func:`hashed_lines` of new documents. Idempotent for a given ``batch_id``.

        A line's ``keeper`` is the largest document id containing it in the first batch that has it.
        """
        if batch_id in self._added:
            return
        documents_by_line = (
            lines.select("line", *DOCUMENT_KEY).distinct().groupBy("line")
        )
        line_stats = documents_by_line.agg(
            count("*").alias("documents"), F.max("id").alias("keeper")
        )
        with TemporaryTables(self._spark) as temp_tables, unless_set(
            self._spark, SORTED_BUCKET_SCAN_CONF
        ):
            self._write(line_stats, staging_path := temp_tables.path("batch"))
            new_lines = self.unseen(self._read(staging_path)).drop("documents")
            entries = (
                self._read(staging_path)
                .drop("keeper")
                .join(new_lines.hint("merge"), "line", "left")
            )
            self.runs = self._compacted(
                [*self.runs, self._new_run(entries, level=0, batches=1)]
            )
        self._added.append(batch_id)
        self._log.append(
            {"buckets": self._buckets, "added": self._added, "runs": self.runs}
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose ``line`` is not yet indexed."""
        for run in self.runs:
            df = df.join(
                self._read(self._folder(run)).hint("merge"), "line", "left_anti"
            )
        return df

    def surplus(
        self, lines: DataFrame, min_documents: int = MIN_DOCUMENTS
    ) -> DataFrame:
        """Return the duplicate ``lines`` that occur in at least ``min_documents`` indexed documents.

        Occurrences in a line's ``keeper`` document are excluded.
        """
        line_stats = lines.select("line").distinct().repartition(self._buckets, "line")
        line_stats = line_stats.selectExpr(
            "line", "0L AS holders", "CAST(NULL AS long) AS kept_by"
        )
        for run in self.runs:
            line_stats = line_stats.join(
                self._read(self._folder(run)).hint("merge"), "line", "left"
            )
            line_stats = line_stats.selectExpr(
                "line",
                "holders + coalesce(documents, 0) AS holders",
                "coalesce(kept_by, keeper) AS kept_by",
            )
        common_lines = line_stats.where(col("holders") >= min_documents)
        return (
            skew_join(lines, common_lines, "line")
            .where("id != kept_by")
            .select(lines.columns)
        )

    def _compacted(self, runs: list[IndexRun]) -> list[IndexRun]:
        for level in itertools.count():
            if sum(
                run.batches for run in runs if run.level == level
            ) < self._fanout ** (level + 1):
                return runs
            input_runs = [run for run in runs if run.level in (level, level + 1)]
            # Use one non-bucketed scan: Spark 4.1 wrongly treats a union of bucketed scans as bucketed.
            entries = self._spark.read.schema(_INDEX_ENTRY_SCHEMA).parquet(
                *map(self._folder, input_runs)
            )
            merged = entries.groupBy("line").agg(
                F.sum("documents").alias("documents"), F.max("keeper").alias("keeper")
            )
            compacted_run = self._new_run(
                merged, level + 1, sum(run.batches for run in input_runs)
            )
            runs = [*(run for run in runs if run not in input_runs), compacted_run]

    def _new_run(self, entries: DataFrame, level: int, batches: int) -> IndexRun:
        run = IndexRun(f"run-{uuid.uuid4().hex}", level, batches)
        self._write(entries, self._folder(run))
        return run

    def _folder(self, run: IndexRun) -> str:
        return f"{self._path}/{run.name}"

    def _write(self, entries: DataFrame, path: str) -> None:
        BucketSpec(["line"], self._buckets).write(
            entries.repartition(self._buckets, "line"), path
        )

    def _read(self, path: str) -> DataFrame:
        return BucketSpec(["line"], self._buckets).read(
            self._spark, path, _INDEX_ENTRY_SCHEMA
        )


def drop_common_lines(
    documents: DataFrame,
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = BATCHES,
) -> DataFrame:
    """Deduplicate long, frequent lines, keeping each only in the document with the largest id.

    The corpus is loaded into a new :class:`LineIndex` in ``batches`` by descending id. The batch
    count bounds the size of the largest shuffle and does not affect the result.

    Adds ``n_lines`` (the original line count), ``dropped_lines`` (zero-based line numbers),
    ``n_dropped`` and ``kept_text`` (the remaining lines joined by newlines). Null or empty text
    counts as one empty line. Null ids sort lowest, all rows with the ``keeper`` id retain the line,
    and duplicate rows count as one document.
    """
    lines_to_drop = _find_lines_to_drop(
        documents, min_characters, min_documents, batches
    )
    line_numbers = coalesce("dropped_lines", array().cast("array<int>"))
    text = text_or_empty()
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    return left_join_on_key(documents, lines_to_drop, MIN_ID_SENTINEL).withColumns(
        {
            "dropped_lines": line_numbers,
            "n_lines": newline_count.cast("long") + 1,
            "n_dropped": size(line_numbers).cast("long"),
            "kept_text": _remove_dropped_lines(text),
        }
    )


def with_deduplicated_text(
    documents: DataFrame,
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = BATCHES,
) -> DataFrame:
    """Return all rows, replacing non-null ``text`` with :func:`drop_common_lines`' ``kept_text``."""
    lines_to_drop = _find_lines_to_drop(
        documents, min_characters, min_documents, batches
    )
    joined = skew_join(
        keyed_rows(documents, MIN_ID_SENTINEL), lines_to_drop, DOCUMENT_KEY, "left"
    )
    updated_row = col("row").withField("text", _remove_dropped_lines(col("row.text")))
    return joined.select(updated_row.alias("row")).select("row.*")


def _find_lines_to_drop(
    documents: DataFrame, min_characters: int, min_documents: int, batches: int
) -> DataFrame:
    """Return the key of each affected document and the line numbers to drop from it."""
    spark = documents.sparkSession
    with TemporaryTables(spark) as temp_tables, unless_set(
        spark, SORTED_BUCKET_SCAN_CONF
    ):
        lines, line_count = temp_tables.write_counted(
            hashed_lines(documents, min_characters)
        )
        buckets = max(get_shuffle_partitions(spark), line_count // LINES_PER_BUCKET)
        index = LineIndex(spark, temp_tables.path("index"), min(buckets, MAX_BUCKETS))
        for batch_id, batch_filter in enumerate(_descending_id_ranges(lines, batches)):
            index.add(lines.where(batch_filter), str(batch_id))
        line_numbers = sort_array(collect_set("number")).alias("dropped_lines")
        lines_to_drop = (
            index.surplus(lines, min_documents).groupBy(*DOCUMENT_KEY).agg(line_numbers)
        )
        return materialize(lines_to_drop, "common-lines")


def _remove_dropped_lines(text: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "dropped_lines")
        return array_join(transform(line_numbers, lambda i: lines[i]), "\n")

    is_unchanged = col("dropped_lines").isNull()
    return when(is_unchanged, text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )


def _descending_id_ranges(lines: DataFrame, n_ranges: int) -> list[Column]:
    """Return predicates for id ranges with roughly equal line counts, highest ids first."""
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    quantile_ids = (
        lines.agg(percentile_approx("id", quantiles)).first()[0] if quantiles else None
    )
    bounds = sorted(set(quantile_ids or []), reverse=True)
    below_bound = [lit(True), *(col("id") < bound for bound in bounds), lit(False)]
    return [upper & ~lower for upper, lower in itertools.pairwise(below_bound)]
