"""Declared schemas, table and stream readers, and sinks."""
