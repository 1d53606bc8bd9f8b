"""Data quality checks for sources, staged rows, keys and song matching."""
