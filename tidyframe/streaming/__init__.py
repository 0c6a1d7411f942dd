"""Structured Streaming versions of the cleaning, merge and API record jobs."""
