"""Small CSV samples of the clean tables, for users who cannot work with the full dataset."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, rand, struct, when, xxhash64

from grantbook.operators.joins import skew_join
from grantbook.sources.delimited import read_csv
from grantbook.sources.single_file import write_csv_file

SAMPLED_TABLES = ("patents", "inventors", "companies", "locations")


def export_sample(df: DataFrame, path: str, size: int, seed: int = 0) -> DataFrame:
    """Write ``size`` random rows (or all, if fewer) to a single CSV file and read it back.

    ``df`` is evaluated twice, so it should be cheap to compute.
    """
    # Pre-sample within each partition so that only about ``size`` rows reach a single task.
    # With this oversampling margin, the probability of getting too few rows is below 1e-20.
    oversample_size = size + 10 * math.sqrt(size) + 100
    presampled_df = df.sample(
        fraction=min(1.0, oversample_size / max(df.count(), 1)), seed=seed
    )
    write_csv_file(presampled_df.orderBy(xxhash64(rand(seed))).limit(size), path)
    return read_csv(df.sparkSession, path, df.schema)


def check_sample(sample_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return one row with both row counts and ``foreign_rows`` (sample ``EXCEPT ALL`` source)."""
    row_struct = struct(*source_df.columns).alias("row")
    sample_keys_df = (
        sample_df.select(row_struct).distinct().withColumn("drawn", lit(True))
    )
    # Unsampled source rows share a null key, so partial aggregation combines them before the shuffle.
    source_keys_df = skew_join(
        source_df.select(row_struct), sample_keys_df, "row", "left"
    ).select(when(col("drawn"), col("row")).alias("row"), lit(False).alias("is_sample"))
    return (
        source_keys_df.unionByName(
            sample_df.select(row_struct, lit(True).alias("is_sample"))
        )
        .groupBy("row")
        .agg(
            count_if("is_sample").alias("drawn"),
            count_if(~col("is_sample")).alias("held"),
        )
        .selectExpr(
            "coalesce(sum(held), 0) AS source_rows",
            "coalesce(sum(drawn), 0) AS sample_rows",
            "coalesce(sum(greatest(drawn - held, 0)), 0) AS foreign_rows",
        )
    )
