"""Continuous versions of the monthly jobs on Structured Streaming."""
