"""Materialized views maintained by streaming queries."""
