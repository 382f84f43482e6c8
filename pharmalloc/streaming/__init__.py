"""Structured Streaming jobs with micro-batch state kept in partitioned tables."""
