"""Readers and writers for input tables, the bar store, CSV and JSON, and published outputs."""
