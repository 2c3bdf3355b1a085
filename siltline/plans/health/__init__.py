"""Feed health monitoring: volume, lag, duplicates and data loss."""
