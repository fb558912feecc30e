"""Structured Streaming jobs that keep curated tables current as rows arrive."""
