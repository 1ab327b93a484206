"""Readers and writers for tables with declared schemas, raw CSV lines, per-entity files and resumable outputs."""
