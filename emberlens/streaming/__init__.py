"""Structured Streaming jobs over call-log files as they land."""
