"""Batch jobs that take their paths and table names as arguments."""
