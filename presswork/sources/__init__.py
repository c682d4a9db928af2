"""Declared schemas, table readers, CSV export and model storage."""
