"""Format conversations as token sequences with a loss mask, and decode them.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``, but it is never tokenised as one string. The
role and text are encoded separately, and the reserved ids of the two markers are inserted directly.
As a result, no token crosses a mask boundary and no text can produce a marker id. Control strings
in the text are also escaped, which keeps the decoded conversation unambiguous too.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from grantbook.llm import arrays
from grantbook.llm.bpe import Codec, Vocabulary
from grantbook.llm.documents import text_or_empty
from grantbook.llm.expressions import with_struct_fields
from grantbook.operators.joins import skew_join
from grantbook.operators.sequences import OrderedGroups
from grantbook.sources.scratch import materialize, materialize_counted

TURNS_PER_ROW = 256

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers, other control strings to escape, and the roles included in the loss.

    Escaping inserts a backslash after the first character of a control string, in addition to any
    backslashes already there. All other text is unchanged.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    other_controls: tuple[str, ...] = ("<|endoftext|>",)
    learned_roles: frozenset[str] = frozenset({"assistant"})
    learn_turn_end: bool = False

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings in id order. Their ids start after the last vocabulary id."""
        return (*self.other_controls, self.turn_start, self.turn_end)

    def marker_ids(self, vocabulary: Vocabulary) -> tuple[int, int]:
        """Return the reserved ids of the turn start and turn end markers."""
        start_id = len(vocabulary.tokens) + len(self.other_controls)
        return start_id, start_id + 1

    def escape(self, text: str) -> str:
        """Escape all control strings in ``text``."""
        return self._before_control_tail("").sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return self._before_control_tail(r"\\").sub(lambda match: match[0][0], text)

    @functools.cache
    def _before_control_tail(self, infix: str) -> re.Pattern:
        control_parts = [
            (re.escape(control[0]), re.escape(control[1:])) for control in self.controls
        ]
        return re.compile(
            "|".join(rf"{head}{infix}(?=\\*{tail})" for head, tail in control_parts)
        )


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Build ``token_ids`` and ``loss_mask`` from ``conv_id``, ``turn``, ``role`` and ``text``.

    Each conversation produces one row unless it exceeds ``turns_per_row`` turns. Longer ones are
    distributed across tasks and split into ``n_parts`` rows, which must be read in ``part`` order.

    Every input row is a turn, including duplicates. Turns are sorted by ``turn`` (nulls last), then
    by role and text. A null role or text is treated as empty, and rows with a null id form one
    conversation. Roles are percent-encoded. Other columns are ignored.
    """
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed_turns = turns.select(
        struct("conv_id").alias("conversation"), turn.alias("turn")
    )
    part_counts = keyed_turns.groupBy("conversation").agg(
        ceil(count("*") / turns_per_row).alias("n_parts")
    )
    long_conversations, n_long = materialize_counted(
        part_counts.where("n_parts > 1"), "long-conversations"
    )

    def collect_turns(df: DataFrame) -> DataFrame:
        sorted_turns = sort_array(collect_list("turn")).alias("turns")
        return df.groupBy("conversation.conv_id", "part", "n_parts").agg(sorted_turns)

    single_part_columns = {"part": lit(0).cast("long"), "n_parts": lit(1).cast("long")}
    parts = collect_turns(
        skew_join(
            keyed_turns, long_conversations, "conversation", "left_anti"
        ).withColumns(single_part_columns)
    )
    if n_long:
        multipart_turns = skew_join(keyed_turns, long_conversations, "conversation")
        multipart_turns = materialize(
            multipart_turns.withColumn("copy", monotonically_increasing_id()), "turns"
        )
        numbered_turns = (
            OrderedGroups.of(multipart_turns, ["conversation"], ["turn", "copy"])
            .numbered("place")
            .rows
        )
        part = expr(f"(place - 1) DIV {turns_per_row}")
        parts = parts.unionByName(
            collect_turns(numbered_turns.withColumn("part", part))
        )

    assembler = _ConversationAssembler(turns.sparkSession, vocabulary, template)
    return_type = "token_ids array<int>, loss_mask array<boolean>"
    assemble_udf = arrays.chunked_udf(
        turns.sparkSession, assembler.assemble, return_type
    )
    return with_struct_fields(parts, assemble_udf(col("turns"))).drop("turns")


def decode_conversations(
    formatted: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode the token ids and loss mask of each row from :func:`format_conversations`.

    Adds ``turns`` (the original ``role`` and ``text`` of each turn), ``loss_text`` (the unescaped
    text selected by the loss mask) and ``formatted_text`` (the text as the model sees it).
    """
    assembler = _ConversationAssembler(formatted.sparkSession, vocabulary, template)
    return_type = f"turns {_TURNS_SCHEMA}, loss_text string, formatted_text string"
    decode_udf = arrays.chunked_udf(
        formatted.sparkSession, assembler.take_apart, return_type
    )
    return with_struct_fields(formatted, decode_udf(struct("token_ids", "loss_mask")))


class _ConversationAssembler:
    def __init__(
        self, spark: SparkSession, vocabulary: Vocabulary, template: ChatTemplate
    ):
        self.codec = Codec(spark, vocabulary)
        self.template = template
        self.start_id, self.end_id = template.marker_ids(vocabulary)

    def assemble(self, conversations: pa.ListArray) -> pa.StructArray:
        turns = conversations.flatten()
        encode = self.codec.encoder.encode
        turn_roles = turns.field("role").dictionary_encode()
        roles = turn_roles.dictionary.to_pylist()
        segments = [
            pa.repeat([self.start_id], len(turns)),
            encode(quote(role) + "\n" for role in roles).take(turn_roles.indices),
            encode(map(self.template.escape, turns.field("text").to_pylist())),
            pa.repeat([self.end_id], len(turns)),
            pa.repeat(encode(["\n"])[0], len(turns)),
        ]
        sizes = np.column_stack([segment.value_lengths() for segment in segments])
        offsets = arrays.sizes_to_offsets(sizes.ravel())
        starts = offsets[:-1].reshape(sizes.shape)
        ids = np.empty(offsets[-1], np.int32)
        for segment, start, size in zip(segments, starts.T, sizes.T):
            ids[arrays.concat_ranges(start, size)] = segment.flatten()

        _, _, text_starts, text_stops, marker_stops = starts.T
        is_loss_turn = np.array(
            [role in self.template.learned_roles for role in roles]
        )[turn_roles.indices]
        mask_deltas = np.zeros(len(ids), np.int8)
        mask_deltas[text_starts[is_loss_turn]] += 1
        mask_deltas[
            (marker_stops if self.template.learn_turn_end else text_stops)[is_loss_turn]
        ] -= 1
        mask = np.cumsum(mask_deltas) > 0

        turn_offsets = arrays.sizes_to_offsets(conversations.value_lengths().to_numpy())
        row_offsets = offsets[turn_offsets * len(segments)]
        columns = [
            pa.ListArray.from_arrays(row_offsets, values) for values in (ids, mask)
        ]
        return pa.StructArray.from_arrays(columns, ["token_ids", "loss_mask"])

    def take_apart(self, rows: pa.StructArray) -> pa.StructArray:
        """Decode all rows as one flat sequence.

        Each row starts with a marker excluded from the loss, so spans never cross row boundaries.
        """
        template = self.template
        ids, mask = (
            np.asarray(rows.field(name).flatten())
            for name in ("token_ids", "loss_mask")
        )
        row_offsets = arrays.sizes_to_offsets(
            rows.field("token_ids").value_lengths().to_numpy()
        )

        def group_by_row(values: pa.Array, positions: np.ndarray) -> pa.ListArray:
            return pa.ListArray.from_arrays(
                np.searchsorted(positions, row_offsets), values
            )

        starts = np.flatnonzero(ids == self.start_id)
        ends = np.flatnonzero(ids == self.end_id)
        bodies = self._decode(ids, starts + 1, ends)
        separators = self._decode(ids, ends + 1, np.append(starts[1:], len(ids)))
        formatted_turns = pc.binary_join_element_wise(
            template.turn_start, bodies, template.turn_end, separators, ""
        )
        role_text_pairs = pc.split_pattern(bodies, "\n", max_splits=1)
        roles = _map_strings(unquote, pc.list_element(role_text_pairs, 0))
        texts = _map_strings(template.unescape, pc.list_element(role_text_pairs, 1))
        loss_starts, loss_stops = arrays.runs(mask & (ids != self.end_id))
        loss_texts = _map_strings(
            template.unescape, self._decode(ids, loss_starts, loss_stops)
        )
        columns = {
            "turns": group_by_row(
                pa.StructArray.from_arrays([roles, texts], ["role", "text"]), starts
            ),
            "loss_text": pc.binary_join(group_by_row(loss_texts, loss_starts), ""),
            "formatted_text": pc.binary_join(group_by_row(formatted_turns, starts), ""),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _decode(
        self, ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> pa.StringArray:
        selected_ids = ids[arrays.concat_ranges(starts, stops - starts)]
        spans = pa.ListArray.from_arrays(
            arrays.sizes_to_offsets(stops - starts), selected_ids
        )
        return self.codec.decode(spans).cast(pa.string())


def _map_strings(func: Callable[[str], str], texts: pa.StringArray) -> pa.StringArray:
    return pa.array(list(map(func, texts.to_pylist())), pa.string())
