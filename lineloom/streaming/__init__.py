"""Structured Streaming jobs that keep tables up to date and accept arbitrarily late data."""
