"""A single-writer log of versioned JSON entries, used to publish commits atomically."""

from __future__ import annotations

import bisect
import json
from typing import Any

from pyspark.sql import SparkSession

from grantbook.sources.files import Location


class CommitLog:
    """A log with consecutive versions starting at 1. A partially written entry is ignored."""

    def __init__(self, spark: SparkSession, log_dir: str):
        self._spark = spark
        self._folder = log_dir
        self._known = 0

    def latest(self) -> int:
        """Return the latest version, or 0. Exponential search keeps file system calls low."""

        def is_missing(version: int) -> bool:
            return not self._file(version).exists()

        last, step = self._known, 1
        while not is_missing(last + step):
            last, step = last + step, 2 * step
        last += bisect.bisect_left(range(last + 1, last + step), True, key=is_missing)
        if last > self._known:
            self._known = last - 1 if self.read(last) is None else last
        return self._known

    def read(self, version: int) -> Any:
        """Return the parsed entry, or ``None`` for version 0 or invalid JSON."""
        try:
            return json.loads(self._file(version).read_text()) if version > 0 else None
        except json.JSONDecodeError:
            return None

    def append(self, entry: Any) -> None:
        """Write ``entry`` as the next version."""
        self._file(self.latest() + 1).write_text(json.dumps(entry))

    def _file(self, version: int) -> Location:
        return Location(self._spark, f"{self._folder}/{version:08d}.json")
