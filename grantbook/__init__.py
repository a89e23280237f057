"""Grantbook: clean, store, report on and analyse bulk patent grant data with Spark."""

from grantbook.options import CleaningOptions
from grantbook.session import build_session
from grantbook.tables import PatentTables, open_tables

__all__ = ["CleaningOptions", "PatentTables", "build_session", "open_tables"]
