"""Structured Streaming jobs: running daily totals and enrichment of arriving lines."""
