"""Structured Streaming jobs that keep telemetry tables current as rows arrive."""
