"""Readers: typed observations, header-bound CSV, zipped archives, monitor text, lookups."""
