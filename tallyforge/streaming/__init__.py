"""Incrementally update stored tables from streaming file sources."""
