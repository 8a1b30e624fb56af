"""Structured Streaming entry points over landed snapshot files."""
