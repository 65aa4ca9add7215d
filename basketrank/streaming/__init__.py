"""Structured Streaming jobs over the event log and the live features they publish."""
