"""Generic DataFrame transformations for change data capture (CDC), independent of any specific feed or table."""
