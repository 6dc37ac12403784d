"""Data sources and sinks: tables, topics, search indexes and file feeds."""
