"""Readers, validation, sinks and the scoring-service log."""
