"""Streaming ingest: typed trips as they arrive, and zip drops as they are uploaded."""
