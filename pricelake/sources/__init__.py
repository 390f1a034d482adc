"""Readers and writers: landed files, bronze, the municipality dimension and lookups."""
