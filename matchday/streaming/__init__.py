"""Structured Streaming jobs that keep the published tables current as raw files land."""
