"""Readers and writers: headerless CSV, zipped CSV archives and stored warehouse tables."""
