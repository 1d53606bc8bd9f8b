"""Lazy, read-only DataFrame plans for the star schema and its four standard questions."""
