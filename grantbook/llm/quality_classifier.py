"""A quality classifier that labels every line of a document as good or bad.

The model is a linear-chain conditional random field (CRF) over the features of each line and its
two neighbours, and the neighbours' labels. A document's score is the length-weighted mean of its
lines' probabilities of being good, i.e. the expected fraction of good text.

Training requires only document-level labels. The longest lines, covering half of a document's text,
inherit its label. The rest stay unlabelled, because good pages contain some noisy lines and
low-quality pages often have a well-formed header.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, xxhash64

from grantbook.llm import arrays, crf
from grantbook.llm.characters import CodePointBatch, CharacterClass, is_in_word_set
from grantbook.llm.documents import text_or_empty
from grantbook.llm.expressions import with_struct_fields
from grantbook.llm.lexicon import STOP_WORDS
from grantbook.sources.scratch import TemporaryTables

MAX_TRAINING_DOCUMENTS = 10_000
MAX_TRAINING_LINES = 200_000
TRAINING_CHAIN_LINES = 128

LINE_FEATURES = (
    "log length",
    "is blank",
    "capitals",
    "digits",
    "white space",
    "punctuation",
    "symbols",
    "log word length",
    "stop words",
    "words equal to the one before",
    "words seen earlier in the line",
    "starts with a capital",
    "ends a sentence",
    "equals an earlier line",
)
_SENTENCE_END_CODE_POINTS = [ord(char) for char in '.?!…。？！"”»)']


@dataclass(frozen=True)
class LineBatch:
    """The lines of a batch of texts: the line count per text, and each line's size and features."""

    counts: np.ndarray
    sizes: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> LineBatch:
        """Split on newlines and extract features. Line sizes count non-whitespace characters."""
        characters = CodePointBatch(texts)
        ends = np.flatnonzero(characters.codes == ord("\n"))
        starts = np.append(0, ends[:-1] + 1)
        line_counts = np.diff(np.searchsorted(starts, characters.offsets))
        bin_ids = (
            arrays.sizes_to_group_ids(ends - starts + 1) * len(CharacterClass)
            + characters.kinds
        )
        class_counts = np.bincount(
            bin_ids, minlength=len(starts) * len(CharacterClass)
        ).reshape(-1, len(CharacterClass))
        class_counts[:, CharacterClass.SPACE] -= 1
        sizes = ends - starts - class_counts[:, CharacterClass.SPACE]
        # The square root transform spreads out small ratios, where good and bad lines differ.
        class_ratios = class_counts / np.maximum(1, ends - starts)[:, None]
        line_features = np.column_stack(
            [
                np.log1p(sizes) / 5,
                sizes == 0,
                np.sqrt(
                    class_ratios[
                        :,
                        [
                            CharacterClass.UPPER,
                            CharacterClass.DIGIT,
                            CharacterClass.SPACE,
                            CharacterClass.PUNCTUATION,
                        ],
                    ]
                ),
                np.sqrt(
                    class_ratios[:, CharacterClass.SYMBOL]
                    + class_ratios[:, CharacterClass.MEASURE]
                ),
                _word_features(characters, starts),
                characters.kinds[starts] == CharacterClass.UPPER,
                np.isin(characters.codes[ends - 1], _SENTENCE_END_CODE_POINTS),
                _seen_before(
                    characters.hashes(starts, ends),
                    arrays.sizes_to_group_ids(line_counts),
                ),
            ]
        )
        return cls(
            line_counts, sizes, _add_neighbour_features(line_features, line_counts)
        )


def _word_features(characters: CodePointBatch, line_starts: np.ndarray) -> np.ndarray:
    starts, ends = arrays.runs(characters.kinds <= CharacterClass.IDEOGRAPH)
    word_hashes = characters.hashes(starts, ends)
    n_words = np.diff(np.searchsorted(starts, line_starts), append=len(starts))
    line_idx = arrays.sizes_to_group_ids(n_words)

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_idx, values, len(line_starts)) / np.maximum(1, n_words)

    return np.column_stack(
        [
            np.log1p(mean_per_line(ends - starts)) / 2,
            np.sqrt(mean_per_line(is_in_word_set(word_hashes, STOP_WORDS))),
            mean_per_line(~arrays.changes(word_hashes, line_idx)),
            mean_per_line(_seen_before(word_hashes, line_idx)),
        ]
    )


def _seen_before(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[
        np.unique(hashes + group_ids.astype(np.uint64), return_index=True)[1]
    ] = False
    return is_duplicate


def _add_neighbour_features(
    features: np.ndarray, line_counts: np.ndarray
) -> np.ndarray:
    """Add a bias term and concatenate the features of the current, previous and next lines."""
    features = np.column_stack([np.ones(len(features)), features])
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    offsets = arrays.sizes_to_offsets(line_counts)
    prev_features[offsets[:-1]] = next_features[offsets[1:] - 1] = 0
    return np.hstack([features, prev_features, next_features])


N_FEATURES = 3 * (1 + len(LINE_FEATURES))


@dataclass(frozen=True)
class LineQualityModel:
    """A fitted CRF, defined by its feature weights and label transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``line_scores`` (each line's probability of being good) and the document's ``score``.

        Reads only ``text`` and requires no shuffle. Null, empty or blank text scores 0. Duplicate
        rows are preserved.
        """
        return_type = "line_scores array<double>, score double"
        score_udf = arrays.chunked_udf(
            documents.sparkSession, self._score_texts, return_type
        )
        return with_struct_fields(documents, score_udf(text_or_empty()))

    def _score_texts(self, texts: pa.Array) -> pa.StructArray:
        lines = LineBatch.of(texts.to_pylist())
        emissions = (lines.features * self.weights).sum(axis=1)
        line_scores = crf.forward_backward(
            emissions, self.transitions, lines.counts
        ).marginals
        offsets = arrays.sizes_to_offsets(lines.counts)
        doc_sizes = np.maximum(1, np.add.reduceat(lines.sizes, offsets[:-1]))
        doc_scores = (
            np.add.reduceat(line_scores * lines.sizes, offsets[:-1]) / doc_sizes
        )
        columns = [
            pa.ListArray.from_arrays(offsets, line_scores),
            pa.array(doc_scores.clip(0, 1)),
        ]
        return pa.StructArray.from_arrays(columns, ["line_scores", "score"])


def fit_line_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
    l2: float = 0.1,
) -> LineQualityModel:
    """Fit the model to ``labels``, with columns ``doc_id`` and ``quality`` (1 = good, 0 = bad).

    Trains on a hash-ordered sample of at most ``max_documents`` documents, capped at ``max_lines``
    lines in total. Features are computed on the executors, so no text is collected to the driver.
    Label rows with nulls are ignored, and a document with conflicting labels counts as bad. With
    no labels, every line scores 0.5.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    labelled = labelled.select(
        xxhash64("doc_id", "text").alias("document"), "quality", "text"
    )
    schema = "document long, chain long, labels array<tinyint>, features array<float>"
    with TemporaryTables(documents.sparkSession) as temp_tables:
        chains = arrays.map_chunks(labelled, _training_chains, schema)
        chains = temp_tables.write(
            chains.withColumn("chain", xxhash64("document", "chain"))
        )
        chain_sizes = chains.select("chain", size("labels").alias("size")).distinct()
        running_total = F.sum("size").over(Window.orderBy("chain"))
        cumulative_sizes = (
            chain_sizes.orderBy("chain")
            .limit(max_lines)
            .withColumn("so_far", running_total)
        )
        max_chain_id = (
            cumulative_sizes.where(col("so_far") <= max_lines)
            .agg(F.max("chain"))
            .first()[0]
        )
        sampled_chains = chains.where(col("chain") <= max_chain_id).dropDuplicates(
            ["chain"]
        )
        table = sampled_chains.toArrow().sort_by("chain")
    line_labels, features = (
        table[name].combine_chunks() for name in ("labels", "features")
    )
    weights, transitions = crf.fit(
        features.flatten().to_numpy().reshape(-1, N_FEATURES).astype(float),
        line_labels.flatten().to_numpy(),
        line_labels.value_lengths().to_numpy(),
        l2,
    )
    return LineQualityModel(weights, transitions)


def _training_chains(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Split each document into bounded-length chains of lines, labelling only its longest lines."""
    lines = LineBatch.of(documents["text"].to_pylist())
    doc_idx = arrays.sizes_to_group_ids(lines.counts)
    offsets = arrays.sizes_to_offsets(lines.counts)

    longest_first = np.lexsort((-lines.sizes, doc_idx))
    cumulative_sizes = arrays.sizes_to_offsets(lines.sizes[longest_first])
    preceding_chars = cumulative_sizes[:-1] - cumulative_sizes[offsets[:-1]][doc_idx]
    labelled_idx = longest_first[
        2 * preceding_chars < np.diff(cumulative_sizes[offsets])[doc_idx]
    ]
    labels = np.full(len(doc_idx), crf.UNKNOWN_LABEL, np.int8)
    labels[labelled_idx] = documents["quality"].to_numpy()[doc_idx[labelled_idx]]

    chain_idx = (np.arange(len(doc_idx)) - offsets[doc_idx]) // TRAINING_CHAIN_LINES
    chain_starts = np.flatnonzero(arrays.changes(doc_idx, chain_idx))
    chain_offsets = np.append(chain_starts, len(doc_idx))
    features = lines.features.astype(np.float32).ravel()
    return pa.record_batch(
        {
            "document": documents["document"].take(doc_idx[chain_starts]),
            "chain": chain_idx[chain_starts],
            "labels": pa.ListArray.from_arrays(chain_offsets, labels),
            "features": pa.ListArray.from_arrays(chain_offsets * N_FEATURES, features),
        }
    )
