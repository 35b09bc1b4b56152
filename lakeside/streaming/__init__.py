"""Structured Streaming jobs with keyed, replay-safe sinks."""
