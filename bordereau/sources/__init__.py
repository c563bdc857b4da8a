"""Schemas, readers and writers for feeds, lookups and published tables."""
