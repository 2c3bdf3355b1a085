"""Queries that need the full change history rather than just the latest version."""
