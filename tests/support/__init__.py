"""Shared test helpers: row builders, comparisons and pure Python reference implementations."""
