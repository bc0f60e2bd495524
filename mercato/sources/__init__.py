"""Declared schemas, readers and the cleaned table bundle."""
