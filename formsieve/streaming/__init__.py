"""Structured Streaming jobs that incrementally update audits and cleaned tables as rows arrive."""
