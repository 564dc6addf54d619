"""Data sources and sinks: incoming CSV files, the database directory and scratch storage."""
