"""Structured Streaming jobs over arriving document lines, employee rows and ratings."""
