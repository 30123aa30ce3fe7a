"""Queries that load, maintain and inspect the headline store."""
