"""Load job: load the clean CSV tables into the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from grantbook.cleaning.files import CleanCsvStore
from grantbook.functions.missing import nullify_missing_values
from grantbook.operators.observe import CountedRows
from grantbook.options import DEFAULT_OPTIONS, CleaningOptions
from grantbook.plans.journal import RowCounts, StepRunner
from grantbook.schemas import CORE_TABLES
from grantbook.session import run_concurrently, unless_set
from grantbook.sources.bucketed import MIN_BUCKETS, estimate_bucket_count
from grantbook.sources.files import Location
from grantbook.sources.parquet import COMPRESSION_CONF
from grantbook.sources.stamps import RunMetadata
from grantbook.sources.warehouse import LINK_LOOKUP, Warehouse


def load_clean_tables(
    spark: SparkSession,
    clean_dir: str,
    table_dir: str,
    optional_tables: Sequence[str] = (),
    options: CleaningOptions = DEFAULT_OPTIONS,
    runner: StepRunner | None = None,
) -> dict[str, RowCounts]:
    """Create or replace the warehouse tables and the link lookup, and register SQL views.

    Missing-value markers load as null and key constraints are not enforced. Each load overwrites
    the previous one, and optional tables that it omits are no longer available.

    Returns the ``stored`` row count per table.
    """
    csv_store = CleanCsvStore(spark, clean_dir)
    warehouse = Warehouse(spark, table_dir)
    runner = runner or StepRunner()
    inputs = {
        name: nullify_missing_values(csv_store.read(name), options.missing_spellings)
        for name in (*CORE_TABLES, *optional_tables)
    }
    metadata = RunMetadata(
        runner.run_id, csv_store.stamp_of("patents").options or options
    )

    def get_bucket_layout(name: str) -> tuple[int, bool]:
        """Return the bucket count and whether it is too high for each task to write all buckets."""
        num_buckets = estimate_bucket_count(
            Location(spark, csv_store.table_path(name)).total_size()
        )
        return num_buckets, num_buckets > MIN_BUCKETS

    def write_table(name: str) -> RowCounts:
        if name == LINK_LOOKUP:
            warehouse.write_link_lookup(
                inputs["relationships"], metadata, *get_bucket_layout("relationships")
            )
            return {}
        counted = CountedRows(inputs[name])
        warehouse.write(name, counted.rows, metadata, *get_bucket_layout(name))
        return {"stored": counted.count()}

    def run_load_step(name: str) -> RowCounts:
        return runner.run(
            f"load_{name}", warehouse.table_path(name), lambda: write_table(name)
        )

    with unless_set(spark, COMPRESSION_CONF):
        counts = run_concurrently(spark, run_load_step, [LINK_LOOKUP, *inputs])
    warehouse.register_views()
    return {name: counts[name] for name in inputs}
