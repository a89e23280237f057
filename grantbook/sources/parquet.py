"""Plain Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from grantbook.sources.files import SUCCESS_MARKER_OPTIONS

# The tables are mostly opaque ids, which Spark's default codec fails to compress.
COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def store_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str | Column] = (),
    gather: bool = True,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads it back.

    ``partition_by`` writes one directory per value, enabling partition pruning. Rows are rebalanced
    first, so a small partition becomes one file and a skewed one is written by many tasks.
    ``gather=False`` skips that shuffle, and each task writes a file to each partition directory.
    ``sort_by`` lets filters on those columns skip row groups within each file.
    """
    output_df = df.hint("rebalance", *partition_by) if partition_by and gather else df
    if sort_by:
        output_df = output_df.sortWithinPartitions(*partition_by, *sort_by)
    writer = output_df.write.options(
        partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS
    )
    writer.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
