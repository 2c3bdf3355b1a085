"""Business analytics across the ingested feeds."""
