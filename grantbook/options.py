"""Cleaning options and their session-level configuration."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from grantbook.functions.missing import MISSING_VALUE_MARKERS

OPTIONS_CONF_KEY = "spark.grantbook.cleaningOptions"


@dataclass(frozen=True)
class CleaningOptions:
    """Minimum years to keep and strings to treat as null. Neither year has an upper bound.

    Pass ``missing_spellings=("",)`` to preserve values such as Namibia's country code ``NA``.
    """

    min_grant_year: int = 2015
    min_filing_year: int = 1900
    missing_spellings: Sequence[str] = MISSING_VALUE_MARKERS

    def __post_init__(self) -> None:
        object.__setattr__(self, "missing_spellings", tuple(self.missing_spellings))

    def to_json(self) -> str:
        """Serialize the options as a JSON object."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> CleaningOptions:
        """Deserialize the output of :meth:`to_json`. Omitted fields use their defaults."""
        return cls(**json.loads(json_str))


DEFAULT_OPTIONS = CleaningOptions()


def get_session_options(spark: SparkSession) -> CleaningOptions:
    """Return the options that this session's queries use to clean raw tables."""
    return CleaningOptions.from_json(spark.conf.get(OPTIONS_CONF_KEY, "{}"))
