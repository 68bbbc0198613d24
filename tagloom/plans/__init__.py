"""Whole jobs composed from operators: bulk load, message ingest, change sync."""
