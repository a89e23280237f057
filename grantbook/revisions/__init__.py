"""Incremental updates, inserts and deletes applied to stored tables without a full reload."""
