"""Structured Streaming jobs over the live outcome feed and landing responses."""
