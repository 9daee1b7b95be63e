"""Readers, table cleaning and sinks."""
