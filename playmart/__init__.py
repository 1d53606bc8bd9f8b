"""Playmart: a star-schema warehouse for music streaming logs, built as PySpark jobs."""

__version__ = "0.1.0"
