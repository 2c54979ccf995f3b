"""Structured Streaming jobs: bookmark state from a toggle stream, catalog ingest from arriving files."""
