"""Scans of landed tables, documents and streams, and the sinks."""
