"""Structured Streaming jobs over arriving line rows."""
