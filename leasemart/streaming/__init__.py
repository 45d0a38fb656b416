"""Structured Streaming jobs over the append-only message log."""
