"""Count rows with the Observation API, without triggering a separate Spark job."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class CountedRows:
    """A DataFrame wrapper that records its row count during an action.

    Run an action on :attr:`rows` or a DataFrame derived from it, then call :meth:`count`.

    The count is exact directly before a write. Further upstream it is only a progress metric, since
    rows are counted again if Spark recomputes a completed stage after losing an executor.
    """

    def __init__(self, df: DataFrame):
        self._source = df
        self._observation = Observation()
        self.rows = df.observe(self._observation, F.count("*").alias("rows"))

    def count(self) -> int:
        """Return the observed row count, blocking until the action completes."""
        try:
            return self._observation.get["rows"]
        except (KeyError, Py4JJavaError):
            # Spark prunes a join branch, including its observation, if the other side is empty.
            return self._source.count()
