"""Structured Streaming variants of the jobs whose inputs land over time."""
