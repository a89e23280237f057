"""Checksums for round-trip validation of formatted conversations."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, expr, length, sha2, size

_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_HASH_COLUMNS = ("turns_sha256", "loss_sha256")


def conversation_digests(decoded: DataFrame) -> DataFrame:
    """Return one digest row per conversation from :func:`grantbook.llm.chat.decode_conversations`.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline, and
    ``loss_sha256`` hashes the text selected by the loss mask. Lengths are in code points. SHA-256 is
    sequential, so all parts of a multipart conversation are streamed through one task. Single-part
    conversations are not shuffled.
    """
    transcript = expr(
        r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    )
    parts = decoded.select(
        "part",
        "n_parts",
        col("conv_id").cast("long"),
        size("turns").cast("long").alias("n_turns"),
        array_join(transcript, "").alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        col("loss_text").alias("loss_sha256"),
        length("formatted_text").cast("long").alias("formatted_chars"),
    )
    single_part_digests = parts.where("n_parts = 1").withColumns(
        {name: sha2(name, 256) for name in _HASH_COLUMNS}
    )
    multipart_rows = parts.where("n_parts > 1")
    sorted_parts = multipart_rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return single_part_digests.drop("part", "n_parts").unionByName(
        sorted_parts.mapInArrow(_digest_parts, _DIGEST_SCHEMA)
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    for _, parts in itertools.groupby(rows, lambda row: row["conv_id"][0].as_py()):
        counts = dict.fromkeys(_COUNT_COLUMNS, 0)
        digests = {name: hashlib.sha256() for name in _HASH_COLUMNS}
        for part in parts:
            for name in counts:
                counts[name] += part[name][0].as_py()
            for name, digest in digests.items():
                digest.update(part[name][0].as_buffer())
        hex_digests = {name: digest.hexdigest() for name, digest in digests.items()}
        values = {"conv_id": part["conv_id"][0].as_py(), **counts, **hex_digests}
        yield pa.RecordBatch.from_pylist(
            [values], part.drop_columns(["part", "n_parts"]).schema
        )
