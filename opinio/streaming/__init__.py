"""Structured Streaming jobs over landed review files."""
