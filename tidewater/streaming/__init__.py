"""Structured Streaming: recurring ingest of landed snapshots, run-log and
response monitoring."""
