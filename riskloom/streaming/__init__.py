"""Structured Streaming jobs over the live transaction feed and the scoring log."""
