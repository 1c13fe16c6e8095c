"""Column functions that turn feed values into stored column values."""
