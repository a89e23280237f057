"""Build sparse MLlib vectors from arrays of entries without running Python on the executors."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, sort_array, struct
from pyspark.sql.types import StructField, StructType

from grantbook.sources.scratch import scratch_path


def sparse_vector_entry(index: Column | str, value: Column | str) -> Column:
    """Build an (index, value) struct for one element of a sparse vector."""
    return struct(index, value).cast("struct<index: int, value: double>")


def with_sparse_vectors(
    df: DataFrame, entries_col: str, num_features: int
) -> DataFrame:
    """Materialize ``df`` with a sparse ``features`` vector built from ``entries_col``.

    Indices must be unique within each row. The vectors are written to Parquet in MLlib's storage
    format and read back as ``VectorUDT``.
    """
    sorted_entries = sort_array(entries_col)
    vector = struct(
        lit(0), lit(num_features), sorted_entries["index"], sorted_entries["value"]
    )
    storage_type = (
        "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
    )
    path = scratch_path(df.sparkSession, "vectors")
    df.withColumn("features", vector.cast(storage_type)).write.parquet(path)
    schema = StructType([*df.schema, StructField("features", VectorUDT())])
    return df.sparkSession.read.schema(schema).parquet(path)
