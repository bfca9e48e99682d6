"""Readers with explicit schemas, and the stored-table sinks."""
