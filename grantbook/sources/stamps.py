"""Track which run wrote each table, so that stale tables from earlier runs are not served.

Every run overwrites the core tables, but writes optional tables only on request. An optional table
from an earlier run belongs to a different cohort, so it is treated as missing but is not deleted.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from grantbook.options import CleaningOptions
from grantbook.sources.files import Location


@dataclass(frozen=True)
class RunMetadata:
    """A ``run`` ID and the cleaning ``options`` used by that run, if known."""

    run: str = field(default_factory=lambda: uuid.uuid4().hex)
    options: CleaningOptions | None = None


class RunMetadataFolder(ABC):
    """A directory of tables, each stored in a subdirectory with a run metadata file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def table_path(self, name: str) -> str:
        """Return the storage path of a table."""

    def stamp_of(self, name: str) -> RunMetadata:
        """Return a table's run metadata.

        The run ID is empty if the table is missing or was written by another tool.
        """
        metadata_file = self._stamp_file(name)
        metadata = (
            json.loads(metadata_file.read_text() or "{}")
            if metadata_file.exists()
            else {}
        )
        options = metadata.get("options")
        return RunMetadata(
            metadata.get("run", ""), options and CleaningOptions(**options)
        )

    def is_current(self, name: str) -> bool:
        """Return whether a table has the same run ID as the current patents table."""
        return self.stamp_of(name).run == self.stamp_of("patents").run

    def put_stamp(self, name: str, metadata: RunMetadata | None = None) -> None:
        """Record run metadata for a table that has been written.

        By default, ``patents`` starts a new run and other tables inherit its metadata.
        """
        metadata = metadata or (
            RunMetadata() if name == "patents" else self.stamp_of("patents")
        )
        self._stamp_file(name).write_text(json.dumps(asdict(metadata)))

    def _stamp_file(self, name: str) -> Location:
        return Location(self.spark, f"{self.table_path(name)}/_stamp.json")
