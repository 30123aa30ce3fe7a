"""Queries that use only posts and trends."""
