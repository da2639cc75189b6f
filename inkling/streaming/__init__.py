"""Structured Streaming jobs over the object change notifications."""
