"""Stored-table jobs and ready-made queries over a directory of input tables."""
