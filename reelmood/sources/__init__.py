"""Data sources and sinks: topics, tables, file directories and saved models."""
