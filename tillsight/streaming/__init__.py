"""Structured Streaming jobs over the till feed."""
