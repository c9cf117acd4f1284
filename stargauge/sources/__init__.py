"""Data sources and sinks: input tables, text archives, stores and scratch storage."""
