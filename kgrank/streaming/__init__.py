"""Structured Streaming jobs over landing N-Triples lines."""
