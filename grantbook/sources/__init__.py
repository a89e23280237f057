"""Readers and writers for raw files, clean files and stored tables."""
