"""Structured Streaming jobs over a directory of arriving sensor files."""
