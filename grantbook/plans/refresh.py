"""Full refresh job: clean, load and publish in a single resumable run."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession

from grantbook.options import DEFAULT_OPTIONS, CleaningOptions
from grantbook.plans.clean import clean_raw_folder
from grantbook.plans.journal import ResumableStepRunner, RowCounts, StepListener
from grantbook.plans.load import load_clean_tables
from grantbook.plans.publish import publish_reports
from grantbook.sources.files import Location
from grantbook.sources.raw import TSV_FILE_NAMES, RawFolder


def refresh(
    spark: SparkSession,
    raw_dir: str,
    clean_dir: str,
    table_dir: str,
    report_dir: str,
    optional_tables: Sequence[str] = (),
    options: CleaningOptions = DEFAULT_OPTIONS,
    on_step: StepListener | None = None,
    compress: bool = True,
) -> dict[str, RowCounts]:
    """Rebuild the clean files, warehouse tables and reports from raw files, overwriting them.

    Each stage reads the previous stage's output. If the last refresh with these arguments was
    interrupted and the raw files are unchanged, the run resumes and skips completed steps.
    ``on_step`` is called with the name of each clean or load step before it starts.
    The clean CSV files are gzipped unless ``compress`` is false.

    Returns the ``read``, ``kept`` and ``stored`` row counts per table.
    """
    settings = repr((raw_dir, table_dir, report_dir, sorted(optional_tables), options))
    fingerprints = _fingerprint_raw_tables(RawFolder(spark, raw_dir))
    runner = ResumableStepRunner(
        spark, f"{clean_dir}/_journal", settings, fingerprints, on_step
    )
    clean_counts = clean_raw_folder(
        spark, raw_dir, clean_dir, optional_tables, options, runner, compress
    )
    load_counts = load_clean_tables(
        spark, clean_dir, table_dir, optional_tables, options, runner
    )
    publish_reports(spark, table_dir, report_dir)
    runner.finish()
    return {table: clean_counts[table] | load_counts[table] for table in load_counts}


def _fingerprint_raw_tables(raw: RawFolder) -> dict[str, str]:
    """Hash each raw table's file names, sizes and timestamps without reading file contents."""
    paths = {table: raw.locate(table) for table in TSV_FILE_NAMES}
    return {
        table: hashlib.sha256(
            repr(Location(raw.spark, path).data_files()).encode()
        ).hexdigest()
        for table, path in paths.items()
        if path
    }
