"""Declared schemas, typed feed scans and the stored-table sinks."""
