"""Spark jobs that turn citizens' service requests, sent as JSON with varying schemas, into tables and reports."""

__version__ = "0.1.0"
