"""Cleaning job: read a directory of raw files and write clean tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from grantbook.cleaning.files import CleanCsvStore
from grantbook.cleaning.relationships import build_relationships
from grantbook.cleaning.rules import (
    CleaningRule,
    get_cohort_ids,
    filter_to_cohort,
    get_cleaning_rule,
)
from grantbook.operators.observe import CountedRows
from grantbook.options import DEFAULT_OPTIONS, CleaningOptions, get_session_options
from grantbook.plans.journal import RowCounts, StepRunner
from grantbook.schemas import CORE_TABLES
from grantbook.session import (
    enable_skew_join_optimization,
    run_concurrently,
    unless_set,
)
from grantbook.sources.parquet import COMPRESSION_CONF
from grantbook.sources.raw import RawFolder
from grantbook.sources.scratch import materialize, scratch_path
from grantbook.sources.stamps import RunMetadata
from grantbook.sources.warehouse import LINK_LOOKUP, Warehouse

Target = CleanCsvStore | Warehouse


def clean_raw_folder(
    spark: SparkSession,
    raw_dir: str,
    clean_dir: str,
    optional_tables: Sequence[str] = (),
    options: CleaningOptions = DEFAULT_OPTIONS,
    runner: StepRunner | None = None,
    compress: bool = False,
) -> dict[str, RowCounts]:
    """Write the six core tables and any ``optional_tables`` as CSV, overwriting existing output.

    All inputs are validated before anything is written, so a missing file or column, or malformed
    quoting, raises ``InputError`` and leaves existing output intact. If ``compress`` is true, the
    CSV files are gzipped.

    Returns the ``read`` and ``kept`` row counts per table.
    """
    raw = RawFolder(spark, raw_dir)
    csv_store = CleanCsvStore(spark, clean_dir, compress)
    with unless_set(spark, COMPRESSION_CONF):
        return _clean_into(
            raw,
            csv_store,
            [*CORE_TABLES, *optional_tables],
            options,
            runner or StepRunner(),
        )


def ensure_warehouse(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    table_dir: str | None = None,
) -> Warehouse:
    """Return the warehouse at ``data_dir``, or build one in ``table_dir`` from its raw tables.

    Raw tables are cleaned directly into the warehouse, skipping the intermediate CSV files.
    ``table_names`` must include upstream dependencies, such as the patents table.
    """
    if Warehouse(spark, data_dir).has("patents"):
        return Warehouse(spark, data_dir)
    warehouse = Warehouse(spark, table_dir or scratch_path(spark, "tables"))
    _clean_into(
        RawFolder(spark, data_dir),
        warehouse,
        table_names,
        get_session_options(spark),
        StepRunner(),
    )
    if LINK_LOOKUP in table_names:
        warehouse.write_link_lookup(warehouse.read("relationships"))
    return warehouse


def _clean_into(
    raw: RawFolder,
    target: Target,
    table_names: Sequence[str],
    options: CleaningOptions,
    runner: StepRunner,
) -> dict[str, RowCounts]:
    """Clean in three phases, each reading the previous one's output to avoid reparsing raw files."""
    spark = raw.spark
    enable_skew_join_optimization(spark)
    derived_tables = ("relationships", LINK_LOOKUP)
    rules = {
        name: get_cleaning_rule(name, options)
        for name in table_names
        if name not in derived_tables
    }
    metadata = RunMetadata(runner.run_id, options)

    def is_pending(name: str) -> bool:
        return not runner.is_finished(f"clean_{name}", target.table_path(name))

    def read_input(name: str) -> DataFrame:
        return raw.read(rules[name].source, rules[name].needs, verify=True)

    inputs = run_concurrently(spark, read_input, filter(is_pending, rules))

    def run_clean_step(name: str, cohort_df: DataFrame | None = None) -> RowCounts:
        def write_output() -> RowCounts:
            if name in rules:
                return _write_table(
                    target, rules[name], inputs[name], cohort_df, metadata
                )
            return _write_links(target)

        return runner.run(f"clean_{name}", target.table_path(name), write_output)

    child_tables = [name for name, rule in rules.items() if rule.cohort_only]
    counts = run_concurrently(
        spark, run_clean_step, [name for name in rules if name not in child_tables]
    )
    cohort_df = None
    if any(name in inputs for name in child_tables):
        cohort_df = materialize(get_cohort_ids(target.read("patents")), "cohort")
    counts |= run_concurrently(
        spark, lambda name: run_clean_step(name, cohort_df), child_tables
    )
    if "relationships" in table_names:
        counts["relationships"] = run_clean_step("relationships")
    return counts


def _write_table(
    target: Target,
    rule: CleaningRule,
    raw_df: DataFrame,
    cohort_df: DataFrame | None,
    metadata: RunMetadata,
) -> RowCounts:
    source = CountedRows(raw_df)
    df = rule.screen(source.rows)
    cleaned = CountedRows(
        rule.deduplicate(filter_to_cohort(df, cohort_df) if rule.cohort_only else df)
    )
    target.write(rule.table, cleaned.rows, metadata)
    return {"read": source.count(), "kept": cleaned.count()}


def _write_links(target: Target) -> RowCounts:
    links = CountedRows(
        build_relationships(target.read("inventors"), target.read("companies"))
    )
    target.write("relationships", links.rows)
    return {"kept": links.count()}
