"""Structured Streaming versions of ingest and the detection rules."""
