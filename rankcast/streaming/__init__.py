"""Structured Streaming jobs that keep stored aggregates up to date."""
