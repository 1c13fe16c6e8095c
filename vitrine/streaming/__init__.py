"""Structured Streaming versions of the ingest: pages arrive as a stream, out of order."""
