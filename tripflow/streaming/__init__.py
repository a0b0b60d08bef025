"""Structured Streaming jobs over monthly file deliveries landing in a folder."""
