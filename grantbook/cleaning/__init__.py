"""Rules for transforming raw patent files into clean tables."""
