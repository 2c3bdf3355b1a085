"""Keyed Parquet tables with atomic commits and catalog registration."""
