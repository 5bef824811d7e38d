"""Structured Streaming jobs over arriving facts, feed rows and stored report responses."""
