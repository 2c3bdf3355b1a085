"""Feed ingestion: batch loads, streaming and failure recovery."""
