"""Structured Streaming jobs over the log of JSON sale messages."""
