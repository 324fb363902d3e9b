"""Structured Streaming jobs over the offer feed and the request log."""
