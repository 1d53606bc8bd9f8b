"""Listening reports: usage, charts, listeners, sessions and artist relationships."""
