"""Structured Streaming ingest of live offers."""
