"""Structured Streaming jobs over delivered ticket files."""
