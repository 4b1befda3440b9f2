"""Structured Streaming jobs over the keyed event log."""
