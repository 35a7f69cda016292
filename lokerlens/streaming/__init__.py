"""Structured Streaming jobs over the landing and postings tables."""
