"""Structured Streaming versions of cleaning and the running reports."""
