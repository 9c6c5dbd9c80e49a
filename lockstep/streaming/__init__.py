"""Structured Streaming jobs that keep tables in step with a feed of rows."""
