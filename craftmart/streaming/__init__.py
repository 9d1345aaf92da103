"""Structured Streaming variants of the report and the load."""
