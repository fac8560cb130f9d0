"""Structured Streaming jobs over arriving catalog rows and export files."""
