"""Structured Streaming jobs that update the tables incrementally as input arrives."""
