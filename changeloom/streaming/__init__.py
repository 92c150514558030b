"""Structured Streaming forms of the replication and join jobs."""
