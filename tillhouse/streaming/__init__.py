"""Structured Streaming jobs that incrementally update the layers between full runs."""
