"""Table storage layout and catalog registration."""
