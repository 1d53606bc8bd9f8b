"""Readers and writers for raw JSON, incoming Parquet batches and warehouse tables."""
