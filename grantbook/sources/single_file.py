"""Write a small result as a single named file instead of a directory of part files.

A single task writes the file, so use these only for bounded results such as top-N lists and samples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from grantbook.sources.delimited import write_csv
from grantbook.sources.files import Location
from grantbook.sources.scratch import scratch_path


def write_csv_file(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    order_by: str | None = None,
) -> None:
    """Write ``columns`` (default: all) as one CSV file, with a header even if there are no rows."""
    single_partition_df = df.repartition(1)
    if order_by:
        single_partition_df = single_partition_df.sortWithinPartitions(order_by)
    staging_path = scratch_path(df.sparkSession, "csv")
    write_csv(single_partition_df.select(list(columns or df.columns)), staging_path)
    _copy_single_part_file(df.sparkSession, staging_path, path)


def write_json_file(df: DataFrame, path: str) -> None:
    """Write a single-row DataFrame as a pretty-printed JSON object, including null fields."""
    staging_path = scratch_path(df.sparkSession, "json")
    df.repartition(1).write.options(ignoreNullFields=False, pretty=True).json(
        staging_path
    )
    _copy_single_part_file(df.sparkSession, staging_path, path)


def _copy_single_part_file(
    spark: SparkSession, staging_path: str, output_path: str
) -> None:
    (part_file,) = Location(spark, staging_path).data_files()
    Location(spark, part_file.path).copy_to(Location(spark, output_path))
