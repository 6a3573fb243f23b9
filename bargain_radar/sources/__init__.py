"""Data sources and sinks: input tables, topics, output tables and scratch storage."""
