"""Structured Streaming jobs: the monthly fact kept by a stream, and CSV intake."""
