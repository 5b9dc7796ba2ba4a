"""Incremental builds and running totals from feed files arriving in folders."""
