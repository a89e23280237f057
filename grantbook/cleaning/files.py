"""Storage for the cleaned CSV tables written by the clean step and read by the load step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.schemas import CLEAN_SCHEMAS, OPTIONAL_TABLES
from grantbook.sources.delimited import read_columns, read_csv, write_csv
from grantbook.sources.files import InputError, Location, require_complete
from grantbook.sources.stamps import RunMetadata, RunMetadataFolder


class CleanCsvStore(RunMetadataFolder):
    """Stores each table as ``clean_<table>.csv``, a directory of part files or a single file.

    If ``compress`` is set, part files are gzipped on write. Reads handle both compressed and
    uncompressed files regardless of this setting.
    """

    def __init__(self, spark: SparkSession, path: str, compress: bool = False):
        super().__init__(spark, path)
        self.compress = compress

    def table_path(self, name: str) -> str:
        return f"{self.path}/clean_{name}.csv"

    def write(
        self, name: str, df: DataFrame, metadata: RunMetadata | None = None
    ) -> None:
        """Overwrite the table's CSV files."""
        df = df.select(CLEAN_SCHEMAS[name].names)
        write_csv(df, self.table_path(name), compress=self.compress)
        if name == "patents" or name in OPTIONAL_TABLES:
            self.put_stamp(name, metadata)

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema; raise if it is missing, incomplete or stale."""
        path = self.table_path(name)
        schema = CLEAN_SCHEMAS[name]
        require_complete(self.spark, path)
        if (
            name in OPTIONAL_TABLES
            and self.stamp_of(name).run
            and not self.is_current(name)
        ):
            raise InputError(
                f"Input {path} is left over from an earlier cleaning of other patents"
            )
        if Location(self.spark, path).is_folder():
            return read_csv(self.spark, path, schema)
        # Single files come from external tools and may be very large or use other line endings.
        raw_df = read_columns(self.spark, path, schema.names, separator=",")
        return raw_df.select(
            [raw_df[field.name].cast(field.dataType) for field in schema]
        )
