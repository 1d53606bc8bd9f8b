"""Warehouse batch jobs: reset, load, build the star schema and analyse it."""
