"""Queries on stories: connected components of corroborating headlines."""
