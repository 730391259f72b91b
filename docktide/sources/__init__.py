"""Explicit schemas, readers, and the storage layer that the jobs write to."""
