"""Parse delimited files into records in parallel and validate their quoting.

A task that starts mid-file cannot tell whether it is inside a quoted field, so Spark's CSV reader
reads a multiline file in a single task. This module reads files as plain lines, which can be split
into blocks. If every line is a complete record, no reassembly is needed. Otherwise each block is
parsed speculatively from both entry states (inside and outside quotes), and one summary row per
block is used to resolve the actual state.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    expr,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from grantbook.functions.quoting import (
    QUOTED_CONTENT_PATTERN,
    field_pattern,
    split_fields,
)
from grantbook.sources.files import InputError
from grantbook.sources.scratch import materialize

_QUOTE_ENTRY_STATES = ("from_outside", "from_inside")


def read_header(spark: SparkSession, path: str, separator: str) -> list[str]:
    """Return the fields of the first non-empty line."""
    first = (
        _read_lines(spark, path)
        .where(_has_text())
        .select(_parse_fields(separator))
        .first()
    )
    return first[0] if first else []


def read_records(
    spark: SparkSession, path: str, header: Sequence[str], separator: str
) -> DataFrame:
    """Return each data record's ``fields`` and ``place``, a sort key for file order.

    Records end at LF or CRLF, and empty lines are skipped. All files are validated eagerly: a
    header mismatch, or a quoted field that is not closed immediately before a separator or the
    end of the record, raises ``InputError``.
    """
    lines = _read_lines(spark, path)
    is_header = _is_header(header, separator)
    if _check_single_line_records(lines, path, is_header, separator):
        records = lines.where(_has_text() & ~is_header)
    else:
        records = materialize(
            _assemble_records(_with_parser_state(lines, separator)), "records"
        )
        bad_row = records.where("ends_inside OR is_broken").first()
        if bad_row and bad_row.ends_inside:
            raise InputError(
                f"Input {path} ends inside a quoted field, in {bad_row.file}"
            )
        if bad_row:
            raise InputError(
                f"Broken quoting in {path}, in {bad_row.file}: {bad_row.value:.200}"
            )
    # The explode stops the optimizer from inlining the parsing into every downstream field filter.
    fields = explode(array(_parse_fields(separator))).alias("fields")
    return records.select(fields, struct("file", "block", "line").alias("place"))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_name").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        "value",
    )


def _has_text() -> Column:
    return ~col("value").isin("", "\r")


def _parse_fields(separator: str) -> Column:
    value = col("value")
    record = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    return split_fields(record, separator)


def _is_header(header: Sequence[str], separator: str) -> Column:
    is_candidate = col("value").contains(max(header, key=len).partition('"')[0])
    return when(is_candidate, _parse_fields(separator) == lit(list(header))).otherwise(
        False
    )


def _matches_quote_transition(
    separator: str, from_inside: bool, to_inside: bool
) -> Column:
    """Return whether a line is well formed for the given start and end quote states."""
    field = field_pattern(separator)
    escaped_sep = re.escape(separator)
    last_field = f'"{QUOTED_CONTENT_PATTERN}' if to_inside else rf"{field}\r?"
    line = concat(lit('"'), "value") if from_inside else col("value")
    matches = line.rlike(rf"\A(?:{field}{escaped_sep})*+{last_field}\z")
    return when(col("value").contains('"'), matches).otherwise(from_inside == to_inside)


def _check_single_line_records(
    lines: DataFrame, path: str, is_header: Column, separator: str
) -> bool:
    """Validate the headers and return whether every other line is a complete, non-header record."""
    block_stats = (
        lines.where(_has_text())
        .withColumn("is_header", is_header)
        .groupBy("file", "block")
        .agg(
            min_by("is_header", "line").alias("starts_with_header"),
            count_if(
                col("is_header") | ~_matches_quote_transition(separator, False, False)
            ).alias("special"),
        )
    )
    file_stats = block_stats.groupBy("file").agg(
        min_by("starts_with_header", "block").alias("has_header"),
        F.sum("special").alias("special"),
    )
    worst = file_stats.orderBy("has_header", desc("special")).first()
    if worst and not worst.has_header:
        raise InputError(
            f"Input {path} has files with different headers, such as {worst.file}"
        )
    return worst is None or worst.special == 1


def _accumulate_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions cumulatively over ``window``.

    ``from_outside`` and ``from_inside`` hold whether the parser ends inside quotes for each entry
    state. A transition keeps, flips or sets the state, so the cumulative result follows from the
    last transition that set it and the number of flips since.
    """
    outside = col("from_outside")
    inside = col("from_inside")
    flipped = col("flipped")
    last_set = last(when(outside == inside, outside != flipped), ignorenulls=True).over(
        window
    )
    return transitions.withColumn(
        "flipped", count_if(outside & ~inside).over(window) % 2 == 1
    ).withColumns(
        {
            "from_outside": coalesce(last_set, lit(False)) != flipped,
            "from_inside": coalesce(last_set, lit(True)) != flipped,
        }
    )


def _with_parser_state(lines: DataFrame, separator: str) -> DataFrame:
    """Return the data lines, each with its record's ``start`` position and parse error flags."""
    block_window = Window.partitionBy("file", "block").orderBy("line")
    file_window = Window.partitionBy("file").orderBy("block")
    prior_blocks = file_window.rowsBetween(Window.unboundedPreceding, -1)

    def last_record_start(state: str) -> Column:
        begins_outside = ~lag(state, 1, state == "from_inside").over(block_window)
        return last(when(begins_outside, struct("block", "line")), True).over(
            block_window
        )

    def select_by_entry_state(prefix: str) -> Column:
        return expr(f"IF(entered_inside, {prefix}from_inside, {prefix}from_outside)")

    transitions = lines.withColumns(
        {
            "opens": _matches_quote_transition(separator, False, True),
            "closes": _matches_quote_transition(separator, True, False),
        }
    ).withColumns({"from_outside": col("opens"), "from_inside": ~col("closes")})
    speculative_lines = _accumulate_transitions(transitions, block_window).withColumns(
        {
            **{
                f"start_{state}": last_record_start(state)
                for state in _QUOTE_ENTRY_STATES
            },
            "texts": count_if(_has_text()).over(block_window),
        }
    )
    # Materialize once, because a second scan might split the files at different block boundaries.
    is_last = lead("line").over(block_window).isNull()
    speculative_lines = materialize(
        speculative_lines.withColumn("is_last", is_last), "lines"
    )
    entry_states = (
        _accumulate_transitions(speculative_lines.where("is_last"), file_window)
        .withColumn("entered_inside", lag("from_outside", 1, False).over(file_window))
        .select(
            "file",
            "block",
            "entered_inside",
            last(select_by_entry_state("start_"), True)
            .over(prior_blocks)
            .alias("earlier_start"),
            zeroifnull(F.sum("texts").over(prior_blocks)).alias("earlier_texts"),
            max_by("from_outside", "block")
            .over(Window.partitionBy("file"))
            .alias("ends_inside"),
        )
    )
    is_first = col("start") == struct("block", "line")
    is_last = ~select_by_entry_state("")
    well_formed = when(
        is_first, col("opens") | _matches_quote_transition(separator, False, False)
    ).otherwise(col("closes") | _matches_quote_transition(separator, True, True))
    # Materialize the entry states so Spark sees they are small enough to broadcast, which avoids
    # shuffling the lines.
    return (
        speculative_lines.join(materialize(entry_states, "entries"), ["file", "block"])
        .withColumn("start", coalesce(select_by_entry_state("start_"), "earlier_start"))
        .where(~is_first | (_has_text() & (col("earlier_texts") + col("texts") > 1)))
        .withColumns({"is_broken": ~well_formed, "is_whole": is_first & is_last})
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Concatenate lines into one row per record.

    A file that ends inside quotes is left as lines, since it could collapse into one huge record.
    """
    is_passthrough = expr("is_whole OR ends_inside")
    ordered = sort_array(collect_list(struct("block", "line", "value")))["value"]
    multiline = (
        lines.where(~is_passthrough)
        .groupBy("file", "start", "ends_inside")
        .agg(
            bool_or("is_broken").alias("is_broken"),
            array_join(ordered, "\n").alias("value"),
        )
        .select("file", "start.*", "ends_inside", "is_broken", "value")
    )
    return lines.where(is_passthrough).select(multiline.columns).unionByName(multiline)
