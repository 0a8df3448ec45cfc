"""Structured Streaming jobs: message archive, live airport statistics and
live scoring of take-offs."""
