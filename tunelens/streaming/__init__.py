"""Structured Streaming versions of the cleaning and running-totals jobs."""
