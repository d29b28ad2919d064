"""Structured Streaming jobs that process incoming flight files."""
