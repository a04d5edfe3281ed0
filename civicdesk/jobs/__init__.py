"""Batch job entry points. Each takes its locations as arguments, writes tables and returns its counts."""
