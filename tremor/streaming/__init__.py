"""Structured Streaming jobs for the live hourly feed."""
