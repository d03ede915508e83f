"""Data sources and sinks: tables, live servers and recorded responses."""
