"""Structured Streaming jobs over arriving cost lines."""
