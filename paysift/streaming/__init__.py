"""Structured Streaming jobs over payments arriving in delivery order."""
