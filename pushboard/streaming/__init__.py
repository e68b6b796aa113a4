"""Structured Streaming sinks that publish micro-batches to dashboard tables."""
