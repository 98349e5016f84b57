"""Structured Streaming jobs over landed disclosure lines and quote pages."""
